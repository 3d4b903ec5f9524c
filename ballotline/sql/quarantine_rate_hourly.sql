-- Records per hour, those yielding no person, and counts per reason.
WITH rec AS (
  SELECT partition, "offset", timestamp, value, CASE WHEN value IS NOT NULL THEN decode(value) END AS text
  FROM voter_messages),
j AS (SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN text::JSON END AS doc FROM rec),
c AS (
  SELECT partition, "offset", timestamp, text,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'not_an_object'
              WHEN json_type(doc, '$.results') IS DISTINCT FROM 'ARRAY' THEN 'no_results'
              WHEN json_array_length(doc, '$.results') = 0 THEN 'empty_results'
              WHEN list_contains(list_transform(json_transform(doc -> '$.results', '["JSON"]'),
                                                lambda x: json_type(x) NOT IN ('OBJECT', 'NULL')), true) THEN 'no_results'
         END AS reason
  FROM j)
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS records, count(reason) AS quarantined,
       count(reason)::DOUBLE / count(*) AS quarantine_share,
       count(*) FILTER (WHERE reason = 'null_value') AS null_value,
       count(*) FILTER (WHERE reason = 'not_an_object') AS not_an_object,
       count(*) FILTER (WHERE reason = 'no_results') AS no_results,
       count(*) FILTER (WHERE reason = 'empty_results') AS empty_results
FROM c GROUP BY 1
