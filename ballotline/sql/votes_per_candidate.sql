-- Distinct votes, voters and share per candidate, roster candidates without votes included.
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
per AS (SELECT candidate_id, count(*) AS votes, count(DISTINCT voter_id) AS voters FROM v GROUP BY 1),
names AS (SELECT id AS candidate_id, min(full_name) AS full_name FROM candidate_roster GROUP BY 1),
j AS (
  SELECT coalesce(per.candidate_id, names.candidate_id) AS candidate_id, names.full_name,
         coalesce(per.votes, 0) AS votes, coalesce(per.voters, 0) AS voters,
         names.candidate_id IS NOT NULL AS known
  FROM per FULL OUTER JOIN names ON per.candidate_id = names.candidate_id)
SELECT candidate_id, full_name, votes, voters,
       votes::DOUBLE / nullif(sum(votes) OVER (), 0) AS share, known
FROM j
