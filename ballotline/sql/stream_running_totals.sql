-- Vote rows and share per candidate, repeats included.
SELECT candidate_id, count(*) AS votes, count(*)::DOUBLE / sum(count(*)) OVER () AS share FROM vote_log GROUP BY 1
