-- Voting times whose votes name more than one candidate.
SELECT voting_time, count(DISTINCT candidate_id) AS candidates, count(*) AS rows,
       list_sort(list(DISTINCT candidate_id)) AS candidate_ids
FROM vote_log GROUP BY 1 HAVING count(DISTINCT candidate_id) > 1
