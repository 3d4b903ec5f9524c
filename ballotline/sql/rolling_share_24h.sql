-- Vote share per candidate over windows [end - 24 h, end), ends stepped hourly.
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
ends AS (SELECT unnest(generate_series(date_trunc('hour', min(voting_time)) + INTERVAL 1 HOUR,
                                       date_trunc('hour', max(voting_time)) + INTERVAL 1 HOUR,
                                       INTERVAL 1 HOUR)) AS window_end FROM v),
c AS (SELECT e.window_end, v.candidate_id, count(*) AS votes
      FROM ends e JOIN v ON v.voting_time >= e.window_end - INTERVAL 24 HOUR AND v.voting_time < e.window_end
      GROUP BY 1, 2)
SELECT window_end, candidate_id, votes, votes::DOUBLE / sum(votes) OVER (PARTITION BY window_end) AS share FROM c
