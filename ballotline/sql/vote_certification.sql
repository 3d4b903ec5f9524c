-- Each distinct vote with the first verdict that applies.
WITH v AS (
  SELECT DISTINCT voter_id, candidate_id, voting_time,
         candidate_id IN (SELECT id FROM candidate_roster) AS known,
         voter_id IN (SELECT id FROM voter_register) AS registered
  FROM vote_log)
SELECT voter_id, candidate_id, voting_time,
       CASE WHEN NOT known THEN 'unknown_candidate'
            WHEN NOT registered THEN 'unknown_voter'
            WHEN row_number() OVER (PARTITION BY voter_id, known ORDER BY voting_time, candidate_id) > 1 THEN 'repeat_vote'
            ELSE 'counted' END AS verdict
FROM v
