-- Leader, runner-up and margin per (non-null) state.
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
p AS (SELECT id AS voter_id, min(state) AS state FROM voter_register GROUP BY 1),
c AS (SELECT p.state, v.candidate_id, count(*) AS votes FROM v LEFT JOIN p USING (voter_id)
      WHERE p.state IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY votes DESC, candidate_id) AS rk FROM c),
s AS (SELECT state,
             max(CASE WHEN rk = 1 THEN candidate_id END) AS leader,
             max(CASE WHEN rk = 1 THEN votes END) AS leader_votes,
             max(CASE WHEN rk = 2 THEN candidate_id END) AS runner_up,
             max(CASE WHEN rk = 2 THEN votes END) AS runner_up_votes
      FROM r GROUP BY 1)
SELECT state, leader, leader_votes, runner_up, runner_up_votes,
       leader_votes - coalesce(runner_up_votes, 0) AS margin,
       coalesce(leader_votes = runner_up_votes, false) AS tied
FROM s
