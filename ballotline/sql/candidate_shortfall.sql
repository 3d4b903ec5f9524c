-- Candidates the table lacks of three, counting rows.
SELECT greatest(0, 3 - count(*))::INTEGER AS shortfall FROM candidate_roster
