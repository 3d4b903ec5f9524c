-- Values delivered more than once, with their earliest record.
WITH k AS (SELECT md5(value) AS value_md5, partition, "offset", timestamp FROM voter_messages WHERE value IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY value_md5 ORDER BY timestamp, partition, "offset") AS rk,
             count(*) OVER (PARTITION BY value_md5) AS copies,
             min(timestamp) OVER (PARTITION BY value_md5) AS first_seen,
             max(timestamp) OVER (PARTITION BY value_md5) AS last_seen
      FROM k)
SELECT value_md5, copies, partition AS first_partition, "offset" AS first_offset, first_seen, last_seen
FROM r WHERE rk = 1 AND copies > 1
