-- Ids whose numbers of register rows and vote rows differ.
WITH v AS (SELECT id, count(*) AS voter_rows FROM voter_register GROUP BY id),
w AS (SELECT voter_id AS id, count(*) AS vote_rows FROM vote_log GROUP BY voter_id),
b AS (SELECT id, coalesce(voter_rows, 0) AS voter_rows, coalesce(vote_rows, 0) AS vote_rows FROM v FULL JOIN w USING (id))
SELECT id, voter_rows, vote_rows, vote_rows - voter_rows AS difference FROM b WHERE vote_rows <> voter_rows
