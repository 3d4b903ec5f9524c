-- Counted votes by place; groups of under 10 votes, or all for one candidate, move up a level.
WITH v AS (
  SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log
  WHERE candidate_id IN (SELECT id FROM candidate_roster) AND voter_id IN (SELECT id FROM voter_register)),
c AS (SELECT voter_id, candidate_id FROM v QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY voting_time, candidate_id) = 1),
home AS (
  SELECT id AS voter_id, country, state, city FROM voter_register
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY country NULLS LAST, state NULLS LAST, city NULLS LAST) = 1),
p0 AS (
  SELECT *, count(*) OVER g >= 10 AND min(candidate_id) OVER g < max(candidate_id) OVER g AS safe
  FROM c JOIN home USING (voter_id) WINDOW g AS (PARTITION BY country, state, city)),
p1 AS (
  SELECT * REPLACE (count(*) OVER g >= 10 AND min(candidate_id) OVER g < max(candidate_id) OVER g AS safe)
  FROM p0 WHERE NOT safe WINDOW g AS (PARTITION BY country, state)),
p2 AS (
  SELECT * REPLACE (count(*) OVER g >= 10 AND min(candidate_id) OVER g < max(candidate_id) OVER g AS safe)
  FROM p1 WHERE NOT safe WINDOW g AS (PARTITION BY country)),
p3 AS (
  SELECT * REPLACE (count(*) OVER () >= 10 AND min(candidate_id) OVER () < max(candidate_id) OVER () AS safe)
  FROM p2 WHERE NOT safe)
SELECT 0 AS level, country, state, city, candidate_id, count(*) AS votes FROM p0 WHERE safe GROUP BY ALL
UNION ALL SELECT 1, country, state, NULL, candidate_id, count(*) FROM p1 WHERE safe GROUP BY ALL
UNION ALL SELECT 2, country, NULL, NULL, candidate_id, count(*) FROM p2 WHERE safe GROUP BY ALL
UNION ALL SELECT 3, NULL, NULL, NULL, candidate_id, count(*) FROM p3 WHERE safe GROUP BY ALL
