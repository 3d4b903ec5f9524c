-- Ids of all current candidates, repeats kept.
SELECT id FROM candidate_roster
