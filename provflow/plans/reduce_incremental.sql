-- Pairs that change when the late records (ts at or after the cutoff) are folded into the graph of the
-- earlier ones: '+' for a pair only in the full reduction, '-' for one only in the earlier reduction.
WITH RECURSIVE obj AS (
  SELECT source, kafka_partition, "position", ts, value, value::JSON AS j
  FROM prov_log
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
env AS (SELECT * FROM obj WHERE j->>'edgeType' IN ('used', 'wasGeneratedBy')),
mem AS (
  SELECT *, json_extract(j, '$.group[' || member || ']') AS m FROM (
    SELECT env.*, unnest(range(CAST(json_array_length(j, '$.group') AS BIGINT))) AS member
    FROM env WHERE json_type(j, '$.group') = 'ARRAY')
  UNION ALL BY NAME
  SELECT env.*, 0 AS member, j AS m FROM env WHERE json_type(j, '$.group') IS DISTINCT FROM 'ARRAY'
),
flat AS (
  SELECT source, kafka_partition, "position", ts, member, m->>'sourceId' AS src, m->>'destId' AS dst,
         m->>'edgeType' AS edge_type, j->>'partition' AS "partition"
  FROM mem WHERE m->>'sourceId' IS NOT NULL AND m->>'destId' IS NOT NULL
),
e_all AS (SELECT DISTINCT src, dst FROM flat),
e_old AS (SELECT DISTINCT src, dst FROM flat WHERE ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'),
walk_all(root, node) AS (
  SELECT DISTINCT src, src FROM e_all WHERE src NOT IN (SELECT dst FROM e_all)
  UNION
  SELECT w.root, e.dst FROM walk_all w JOIN e_all e ON e.src = w.node
),
walk_old(root, node) AS (
  SELECT DISTINCT src, src FROM e_old WHERE src NOT IN (SELECT dst FROM e_old)
  UNION
  SELECT w.root, e.dst FROM walk_old w JOIN e_old e ON e.src = w.node
),
r_all AS (SELECT DISTINCT root AS src, node AS dst FROM walk_all WHERE root <> node AND node NOT IN (SELECT src FROM e_all)),
r_old AS (SELECT DISTINCT root AS src, node AS dst FROM walk_old WHERE root <> node AND node NOT IN (SELECT src FROM e_old))
SELECT '+' AS op, src, dst FROM (SELECT * FROM r_all EXCEPT SELECT * FROM r_old)
UNION ALL
SELECT '-' AS op, src, dst FROM (SELECT * FROM r_old EXCEPT SELECT * FROM r_all)
