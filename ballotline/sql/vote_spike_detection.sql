-- Hours whose votes exceed the previous 24 hours' mean by more than three population sd.
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
h AS (SELECT date_trunc('hour', voting_time) AS hour, count(*) AS votes FROM v GROUP BY 1),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h),
s AS (SELECT hours.hour, coalesce(h.votes, 0) AS votes FROM hours LEFT JOIN h USING (hour)),
w AS (SELECT hour, votes, row_number() OVER (ORDER BY hour) AS n,
             avg(votes) OVER (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean,
             stddev_pop(votes) OVER (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS sd
      FROM s)
SELECT hour, votes, mean, sd, CASE WHEN sd <> 0 THEN (votes - mean) / sd END AS z
FROM w WHERE n > 24 AND votes > mean + 3 * sd AND votes > mean
