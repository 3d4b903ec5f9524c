-- Votes and share per candidate within each voter state (least non-null state of the voter).
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
p AS (SELECT id AS voter_id, min(state) AS state FROM voter_register GROUP BY 1),
c AS (SELECT p.state, v.candidate_id, count(*) AS votes FROM v LEFT JOIN p USING (voter_id) GROUP BY 1, 2)
SELECT state, candidate_id, votes, votes::DOUBLE / sum(votes) OVER (PARTITION BY state) AS share FROM c
