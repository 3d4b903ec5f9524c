-- Records timestamped before the latest timestamp of an earlier offset in their partition.
WITH r AS (SELECT DISTINCT partition, "offset", timestamp FROM voter_messages),
m AS (SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark FROM r)
SELECT partition, "offset", timestamp, high_mark, (epoch_us(high_mark) - epoch_us(timestamp)) / 1e6 AS lateness_seconds
FROM m WHERE timestamp < high_mark
