-- Vote rows per candidate in one-minute windows of voting time.
SELECT date_trunc('minute', voting_time) AS window_start, date_trunc('minute', voting_time) + INTERVAL 1 MINUTE AS window_end,
       candidate_id, count(*) AS votes
FROM vote_log GROUP BY 1, 2, 3
