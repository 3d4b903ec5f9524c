-- Registered ids per state and the share that cast at least one vote.
WITH ids AS (SELECT id, min(state) AS state FROM voter_register GROUP BY 1),
voted AS (SELECT DISTINCT voter_id AS id FROM vote_log)
SELECT state, count(*) AS registered, count(voted.id) AS voted, count(voted.id)::DOUBLE / count(*) AS turnout
FROM ids LEFT JOIN voted USING (id) GROUP BY 1
