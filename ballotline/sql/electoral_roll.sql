-- One entry per id, numbered within its state by name.
WITH e AS (
  SELECT id, state, city, street, last_name, first_name FROM voter_register
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY state NULLS LAST, city NULLS LAST, street NULLS LAST, last_name NULLS LAST, first_name NULLS LAST) = 1)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY last_name NULLS LAST, first_name NULLS LAST, id) AS number,
       id, last_name, first_name, street, city
FROM e
