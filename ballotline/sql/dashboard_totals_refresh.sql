-- Votes at their first arrival, added per arrival day to the total of their own voting day.
WITH v AS (
  SELECT voter_id, candidate_id, CAST(voting_time AS DATE) AS voting_day, CAST(min(arrived_at) AS DATE) AS refresh_day
  FROM vote_arrivals GROUP BY voter_id, candidate_id, voting_time),
a AS (SELECT refresh_day, voting_day, candidate_id, count(*) AS added FROM v GROUP BY ALL)
SELECT refresh_day, voting_day, candidate_id, added,
       (sum(added) OVER (PARTITION BY voting_day, candidate_id ORDER BY refresh_day))::BIGINT AS votes
FROM a
