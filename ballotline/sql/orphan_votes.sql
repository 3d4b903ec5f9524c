-- Distinct votes pointing to no registered voter or no roster candidate.
WITH c AS (SELECT voter_id, candidate_id, voting_time, count(*) AS copies FROM vote_log GROUP BY 1, 2, 3)
SELECT voter_id, candidate_id, voting_time,
       voter_id NOT IN (SELECT id FROM voter_register) AS unknown_voter,
       candidate_id NOT IN (SELECT id FROM candidate_roster) AS unknown_candidate,
       copies
FROM c
WHERE voter_id NOT IN (SELECT id FROM voter_register) OR candidate_id NOT IN (SELECT id FROM candidate_roster)
