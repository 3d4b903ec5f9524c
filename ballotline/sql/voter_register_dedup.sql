-- One row per stored id: rows, distinct versions and its least whole row.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, full_name NULLS FIRST, date_of_birth NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, email NULLS FIRST, phone_number NULLS FIRST, street NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, national_id NULLS FIRST) AS rk,
         count(*) OVER (PARTITION BY id) AS rows
  FROM voter_register),
v AS (SELECT id, count(DISTINCT (first_name, last_name, full_name, date_of_birth, gender, age, email, phone_number,
                                  street, city, state, country, national_id)) AS versions
      FROM voter_register GROUP BY 1)
SELECT r.id, rows, versions, first_name, last_name, full_name, date_of_birth, gender, age, email, phone_number,
       street, city, state, country, national_id
FROM r JOIN v USING (id) WHERE rk = 1
