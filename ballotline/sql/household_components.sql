-- Ids linked through a shared email (trimmed, lower case) or phone number (its digits,
-- at least 7), transitively; each id with the least id of its component and its size.
WITH RECURSIVE keyed AS (
  SELECT id, 'e:' || lower(trim(email)) AS link FROM voter_register
  WHERE id IS NOT NULL AND email IS NOT NULL AND lower(trim(email)) <> ''
  UNION
  SELECT id, 'p:' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM voter_register
  WHERE id IS NOT NULL AND length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7),
edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM keyed a JOIN keyed b USING (link)),
nodes AS (SELECT DISTINCT id FROM voter_register WHERE id IS NOT NULL),
reach(src, dst) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS id, min(dst) AS component, count(DISTINCT dst) AS size FROM reach GROUP BY 1
