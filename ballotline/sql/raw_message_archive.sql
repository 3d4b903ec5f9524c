-- Every record, decoded, with its UTC day.
SELECT partition, "offset", timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS day,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS text
FROM voter_messages
