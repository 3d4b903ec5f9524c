-- Votes over the full cube of (gender, band, candidate_id); level is the rolled-up bitmask.
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
p AS (SELECT id AS voter_id, min(lower(trim(gender))) AS gender, max(age) AS age FROM voter_register GROUP BY 1),
b AS (
  SELECT p.gender, v.candidate_id,
         CASE WHEN p.age IS NULL THEN NULL WHEN p.age <= 18 THEN 'under_19'
              WHEN p.age <= 29 THEN '19-29' WHEN p.age <= 39 THEN '30-39' WHEN p.age <= 49 THEN '40-49'
              WHEN p.age <= 59 THEN '50-59' WHEN p.age <= 69 THEN '60-69' ELSE '70+' END AS band
  FROM v LEFT JOIN p USING (voter_id))
SELECT gender, band, candidate_id,
       (grouping(gender) + 2 * grouping(band) + 4 * grouping(candidate_id))::INTEGER AS level,
       count(*) AS votes
FROM b GROUP BY CUBE (gender, band, candidate_id)
