-- People of the topic: each element of a record's results array, when the value is
-- one JSON object whose results is an array of objects or nulls.  Integer leaves
-- must be JSON integers in the 32-bit range; text leaves keep numbers as JSON text.
WITH rec AS (
  SELECT partition, "offset", timestamp, value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END AS doc
  FROM voter_messages),
arr AS (
  SELECT partition, "offset", timestamp, doc -> '$.results' AS results
  FROM rec
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'
    AND NOT list_contains(list_transform(json_transform(doc -> '$.results', '["JSON"]'),
                                         lambda x: json_type(x) NOT IN ('OBJECT', 'NULL')), true)),
people AS (
  SELECT partition, "offset", timestamp, position, results -> position::INTEGER AS p
  FROM (SELECT *, unnest(range(json_array_length(results)::BIGINT)) AS position FROM arr)),
typed AS (
  SELECT partition, "offset", timestamp, position,
         p ->> '$.gender' AS gender,
         p ->> '$.name.title' AS name_title,
         p ->> '$.name.first' AS name_first,
         p ->> '$.name.last' AS name_last,
         CASE WHEN json_type(p, '$.location.street.number') IN ('BIGINT', 'UBIGINT') AND (p ->> '$.location.street.number')::HUGEINT BETWEEN -2147483648 AND 2147483647 THEN (p ->> '$.location.street.number')::INTEGER END AS location_street_number,
         p ->> '$.location.street.name' AS location_street_name,
         p ->> '$.location.city' AS location_city,
         p ->> '$.location.state' AS location_state,
         p ->> '$.location.country' AS location_country,
         CASE WHEN json_type(p, '$.location.postcode') IN ('BIGINT', 'UBIGINT') AND (p ->> '$.location.postcode')::HUGEINT BETWEEN -2147483648 AND 2147483647 THEN (p ->> '$.location.postcode')::INTEGER END AS location_postcode,
         p ->> '$.location.coordinates.latitude' AS location_coordinates_latitude,
         p ->> '$.location.coordinates.longitude' AS location_coordinates_longitude,
         p ->> '$.location.timezone.offset' AS location_timezone_offset,
         p ->> '$.location.timezone.description' AS location_timezone_description,
         p ->> '$.email' AS email,
         p ->> '$.login.uuid' AS login_uuid,
         p ->> '$.login.username' AS login_username,
         p ->> '$.dob.date' AS dob_date,
         CASE WHEN json_type(p, '$.dob.age') IN ('BIGINT', 'UBIGINT') AND (p ->> '$.dob.age')::HUGEINT BETWEEN -2147483648 AND 2147483647 THEN (p ->> '$.dob.age')::INTEGER END AS dob_age,
         p ->> '$.registered.date' AS registered_date,
         CASE WHEN json_type(p, '$.registered.age') IN ('BIGINT', 'UBIGINT') AND (p ->> '$.registered.age')::HUGEINT BETWEEN -2147483648 AND 2147483647 THEN (p ->> '$.registered.age')::INTEGER END AS registered_age,
         p ->> '$.phone' AS phone,
         p ->> '$.cell' AS cell,
         p ->> '$.id.name' AS id_name,
         p ->> '$.id.value' AS id_value,
         p ->> '$.picture.large' AS picture_large,
         p ->> '$.picture.medium' AS picture_medium,
         p ->> '$.picture.thumbnail' AS picture_thumbnail,
         p ->> '$.nat' AS nat
  FROM people),
flat AS (
  SELECT partition, "offset", timestamp, position,
         login_uuid AS id, name_first AS first_name, name_last AS last_name,
         name_first || ' ' || name_last AS full_name, dob_date AS date_of_birth, gender, dob_age AS age, email,
         phone AS phone_number, coalesce(location_street_name, '') AS street, location_city AS city,
         location_state AS state, location_country AS country, nat AS national_id
  FROM typed),
voters AS (SELECT * FROM flat WHERE age > 18),
cands AS (
  SELECT id, row_number() OVER (ORDER BY id) - 1 AS slot, count(*) OVER () AS n
  FROM (SELECT DISTINCT id FROM candidate_roster WHERE id IS NOT NULL)),
batched AS (
  SELECT *, floor(epoch_us(timestamp) / 3600000000)::BIGINT AS batch_id FROM voters),
assigned AS (
  SELECT b.*, c.id AS candidate_id, to_timestamp((b.batch_id + 1) * 3600) AS voting_time
  FROM batched b JOIN cands c
    ON c.slot = CAST(concat('0x', substr(md5(concat('42:', b.batch_id)), 1, 8)) AS BIGINT) % c.n)
SELECT id, first_name, last_name, full_name, date_of_birth, gender, age, email, phone_number, street, city, state, country, national_id, batch_id, candidate_id FROM assigned
