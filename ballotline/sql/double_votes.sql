-- Voters with more than one distinct vote.
WITH c AS (SELECT voter_id, candidate_id, voting_time, count(*) AS n FROM vote_log GROUP BY 1, 2, 3)
SELECT voter_id, count(*) AS votes, count(DISTINCT candidate_id) AS candidates,
       min(voting_time) AS first_vote, max(voting_time) AS last_vote, sum(n) - count(*) AS replayed_rows
FROM c GROUP BY 1 HAVING count(*) > 1
