-- Votes per candidate by the voter's least trimmed, lower-cased gender.
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
p AS (SELECT id AS voter_id, min(lower(trim(gender))) AS gender FROM voter_register GROUP BY 1)
SELECT p.gender, v.candidate_id, count(*) AS votes FROM v LEFT JOIN p USING (voter_id) GROUP BY 1, 2
