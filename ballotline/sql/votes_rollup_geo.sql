-- Votes and voters rolled up city, state, country, total, by each voter's least (country, state, city).
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
ranked AS (
  SELECT id AS voter_id, country, state, city,
         row_number() OVER (PARTITION BY id ORDER BY country NULLS LAST, state NULLS LAST, city NULLS LAST) AS rk
  FROM voter_register),
p AS (SELECT voter_id, country, state, city FROM ranked WHERE rk = 1),
j AS (SELECT v.voter_id, p.country, p.state, p.city FROM v LEFT JOIN p USING (voter_id))
SELECT country, state, city,
       (grouping(city) + grouping(state) + grouping(country))::INTEGER AS level,
       count(*) AS votes, count(DISTINCT voter_id) AS voters
FROM j GROUP BY ROLLUP (country, state, city)
