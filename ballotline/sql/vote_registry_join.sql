-- Each distinct vote with the candidate's name and the voter's gender, age, state and city.
WITH v AS (SELECT DISTINCT voter_id, candidate_id, voting_time FROM vote_log),
p AS (SELECT id AS voter_id, min(lower(trim(gender))) AS gender, max(age) AS age, min(state) AS state, min(city) AS city
      FROM voter_register GROUP BY 1),
n AS (SELECT id AS candidate_id, min(full_name) AS candidate_name FROM candidate_roster GROUP BY 1)
SELECT v.voter_id, v.candidate_id, v.voting_time, n.candidate_name, p.gender, p.age, p.state, p.city
FROM v LEFT JOIN p USING (voter_id) LEFT JOIN n USING (candidate_id)
