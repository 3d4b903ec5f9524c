-- The ten cities giving each candidate the most votes.
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
p AS (SELECT id AS voter_id, min(city) AS city FROM voter_register GROUP BY 1),
c AS (SELECT v.candidate_id, p.city, count(*) AS votes FROM v JOIN p USING (voter_id)
      WHERE p.city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY votes DESC, city) AS rank FROM c)
SELECT candidate_id, rank::INTEGER AS rank, city, votes FROM r WHERE rank <= 10
