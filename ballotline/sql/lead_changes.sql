-- The standing of all candidates at every voting time, those that lead alone, and where the leader changes.
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
standing AS (
  SELECT t.voting_time, v.candidate_id, count(*) AS votes
  FROM (SELECT DISTINCT voting_time FROM v) t JOIN v ON v.voting_time <= t.voting_time
  GROUP BY ALL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY voting_time ORDER BY votes DESC) AS place, sum(votes) OVER (PARTITION BY voting_time) AS total
  FROM standing),
alone AS (
  SELECT voting_time, min(candidate_id) AS leader, min(votes) AS leader_votes, min(total) AS total_votes
  FROM ranked WHERE place = 1 GROUP BY voting_time HAVING count(*) = 1),
l AS (SELECT *, lag(leader) OVER (ORDER BY voting_time) AS previous_leader FROM alone)
SELECT voting_time AS changed_at, leader, leader_votes, total_votes::BIGINT AS total_votes, previous_leader
FROM l WHERE leader IS DISTINCT FROM previous_leader
