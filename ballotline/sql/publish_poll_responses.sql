-- One unkeyed message per successful response with a body.
SELECT NULL::BLOB AS key, encode(body) AS value FROM poll_responses WHERE status = 200 AND body IS NOT NULL
