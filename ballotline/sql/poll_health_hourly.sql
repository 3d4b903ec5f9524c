-- Poller responses per hour by outcome, with latency percentiles.
SELECT date_trunc('hour', requested_at) AS hour, count(*) AS responses,
       count(*) FILTER (WHERE status = 200) AS ok,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       count(*) FILTER (WHERE status = 200 AND body IS NOT NULL) AS published,
       quantile_cont(elapsed_ms, 0.5) AS p50_ms, quantile_cont(elapsed_ms, 0.95) AS p95_ms, max(elapsed_ms) AS max_ms
FROM poll_responses GROUP BY 1
