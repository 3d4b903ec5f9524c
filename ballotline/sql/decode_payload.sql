-- Record values as UTF-8 text.
SELECT partition, "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS value FROM voter_messages
