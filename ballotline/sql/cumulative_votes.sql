-- Running vote totals per candidate over every hour of the voting span.
WITH h AS (
  SELECT date_trunc('hour', voting_time) AS hour, candidate_id, count(*) AS votes
  FROM (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log) GROUP BY 1, 2),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h),
cands AS (SELECT DISTINCT candidate_id FROM vote_log),
g AS (SELECT hours.hour, cands.candidate_id, coalesce(h.votes, 0) AS votes
      FROM hours, cands LEFT JOIN h ON h.hour = hours.hour AND h.candidate_id = cands.candidate_id),
r AS (SELECT hour, candidate_id, votes,
             sum(votes) OVER (PARTITION BY candidate_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_votes
      FROM g)
SELECT hour, candidate_id, votes, running_votes::BIGINT AS running_votes,
       running_votes::DOUBLE / nullif(sum(running_votes) OVER (PARTITION BY hour), 0) AS running_share
FROM r
