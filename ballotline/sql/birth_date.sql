-- Candidate feed rows with their first person and the reason it can or cannot be a candidate.
WITH f AS (
  SELECT seq, status, body, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS doc
  FROM candidate_feed),
fp AS (
  SELECT *,
         CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'
                   AND NOT list_contains(list_transform(json_transform(doc -> '$.results', '["JSON"]'),
                                                        lambda x: json_type(x) NOT IN ('OBJECT', 'NULL')), true)
                   AND json_type(doc, '$.results[0]') = 'OBJECT'
              THEN doc -> '$.results[0]' END AS p
  FROM f),
fc AS (
  SELECT seq, status, doc, p,
         p ->> '$.login.uuid' AS uuid, p ->> '$.name.first' AS first_name, p ->> '$.name.last' AS last_name,
         CASE WHEN json_type(p, '$.dob.age') IN ('BIGINT', 'UBIGINT') AND (p ->> '$.dob.age')::HUGEINT BETWEEN -2147483648 AND 2147483647 THEN (p ->> '$.dob.age')::INTEGER END AS age,
         CASE WHEN json_type(p, '$.location.street.number') IN ('BIGINT', 'UBIGINT') AND (p ->> '$.location.street.number')::HUGEINT BETWEEN -2147483648 AND 2147483647 THEN (p ->> '$.location.street.number')::INTEGER END AS street_number,
         p ->> '$.dob.date' AS dob_date
  FROM fp),
checked AS (
  SELECT *,
         CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
              WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'unparsable'
              WHEN p IS NULL THEN 'no_person'
              WHEN uuid IS NULL OR first_name IS NULL THEN 'missing_id_or_name'
              WHEN age IS NULL THEN 'bad_age'
              WHEN age < 22 THEN 'under_22'
              WHEN uuid IN (SELECT id FROM candidate_roster) THEN 'already_candidate' END AS pre
  FROM fc),
reasons AS (
  SELECT *, coalesce(pre, CASE WHEN seq = min(seq) FILTER (WHERE pre IS NULL) OVER (PARTITION BY uuid)
                               THEN 'eligible' ELSE 'repeat' END) AS reason
  FROM checked),
candidate_rows AS (
  SELECT seq, reason, uuid AS id, first_name, last_name, first_name || ' ' || last_name AS full_name,
         CASE WHEN regexp_matches(dob_date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$')
                   AND try_strptime(substr(dob_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
              THEN substr(dob_date, 1, 10) END AS date_of_birth,
         p ->> '$.gender' AS gender, age, p ->> '$.email' AS email, p ->> '$.phone' AS phone_number,
         CAST(street_number AS VARCHAR) || ' ' || (p ->> '$.location.street.name') AS street,
         p ->> '$.location.city' AS city, p ->> '$.location.state' AS state, p ->> '$.location.country' AS country,
         p ->> '$.nat' AS national_id, p ->> '$.picture.large' AS picture_url
  FROM reasons),
ok AS (SELECT * FROM candidate_rows c JOIN fc USING (seq) WHERE fc.status = 200 AND fc.p IS NOT NULL)
SELECT seq, dob_date AS dob, date_of_birth FROM ok
