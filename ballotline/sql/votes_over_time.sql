-- Distinct votes per candidate per hour of voting time.
SELECT date_trunc('hour', voting_time) AS hour, candidate_id, count(*) AS votes
FROM (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log)
GROUP BY 1, 2
