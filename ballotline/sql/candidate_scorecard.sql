-- One card per roster id with vote totals and rank among roster candidates.
WITH pick AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY first_name, last_name, full_name, date_of_birth, gender,
         CAST(age AS VARCHAR), email, phone_number, street, city, state, country, national_id, picture_url) AS rk
  FROM candidate_roster),
t AS (SELECT candidate_id AS id, count(*) AS votes, min(voting_time) AS first_vote, max(voting_time) AS last_vote
      FROM (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log) GROUP BY 1),
c AS (SELECT pick.id, full_name, age, state, picture_url, coalesce(t.votes, 0) AS votes, first_vote, last_vote
      FROM pick LEFT JOIN t ON t.id = pick.id WHERE rk = 1)
SELECT *, (rank() OVER (ORDER BY votes DESC))::INTEGER AS rank FROM c
