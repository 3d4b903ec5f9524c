-- Votes per candidate in the last 24 hours of the log (ending at the hour after the
-- latest vote) against the 24 hours before, with change and growth.
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
h AS (SELECT date_trunc('hour', voting_time) AS hour, candidate_id, count(*) AS votes FROM v GROUP BY 1, 2),
e AS (SELECT max(hour) + INTERVAL 1 HOUR AS end_hour FROM h),
a AS (SELECT h.candidate_id, h.votes, (epoch(e.end_hour) - epoch(h.hour)) / 3600 AS age FROM h, e),
per AS (SELECT candidate_id,
               sum(CASE WHEN age <= 24 THEN votes ELSE 0 END) AS votes_last,
               sum(CASE WHEN age > 24 AND age <= 48 THEN votes ELSE 0 END) AS votes_before
        FROM a GROUP BY 1)
SELECT candidate_id, votes_last::BIGINT AS votes_last, votes_before::BIGINT AS votes_before,
       (votes_last - votes_before)::BIGINT AS change,
       (votes_last - votes_before)::DOUBLE / nullif(votes_before, 0) AS growth
FROM per
