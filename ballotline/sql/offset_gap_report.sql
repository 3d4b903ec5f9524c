-- Missing offset ranges between consecutive present offsets of each partition.
WITH o AS (SELECT DISTINCT partition, "offset" FROM voter_messages),
n AS (SELECT partition, "offset", lead("offset") OVER (PARTITION BY partition ORDER BY "offset") AS nxt FROM o)
SELECT partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
