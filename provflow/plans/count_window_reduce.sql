-- Root-to-leaf pairs within each run of 10,000 accepted notifications per partition.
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
acc AS (
  SELECT DISTINCT ON (source, kafka_partition, "position") source, kafka_partition, "position", ts, j, j->>'partition' AS "partition"
  FROM obj WHERE j->>'edgeType' IN ('used', 'wasGeneratedBy')
),
num AS (
  SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY ts, source, "position", kafka_partition) AS rn,
         epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY "partition" ORDER BY ts, source, "position", kafka_partition) AS dt
  FROM acc
),
ch AS (SELECT *, (rn - 1) // 10000 AS chunk FROM num),
memk AS (
  SELECT "partition", chunk, json_extract(j, '$.group[' || member || ']') AS m FROM (
    SELECT *, unnest(range(CAST(json_array_length(j, '$.group') AS BIGINT))) AS member
    FROM ch WHERE json_type(j, '$.group') = 'ARRAY')
  UNION ALL BY NAME
  SELECT "partition", chunk, j AS m FROM ch WHERE json_type(j, '$.group') IS DISTINCT FROM 'ARRAY'
),
ek AS (SELECT DISTINCT "partition", chunk, m->>'sourceId' AS src, m->>'destId' AS dst FROM memk
       WHERE m->>'sourceId' IS NOT NULL AND m->>'destId' IS NOT NULL),
kroots AS (
  SELECT DISTINCT "partition", chunk, src AS node FROM ek r WHERE NOT EXISTS (SELECT 1 FROM ek d WHERE d."partition" IS NOT DISTINCT FROM r."partition" AND d.chunk IS NOT DISTINCT FROM r.chunk AND d.dst = r.src)
),
kwalk("partition", chunk, root, node) AS (
  SELECT "partition", chunk, node, node FROM kroots
  UNION
  SELECT w."partition", w.chunk, w.root, ek.dst FROM kwalk w JOIN ek ON w."partition" IS NOT DISTINCT FROM ek."partition" AND w.chunk IS NOT DISTINCT FROM ek.chunk AND ek.src = w.node
),
kpairs AS (
  SELECT DISTINCT w."partition", w.chunk, w.root AS src, w.node AS dst FROM kwalk w
  WHERE w.root <> w.node AND NOT EXISTS (SELECT 1 FROM ek WHERE w."partition" IS NOT DISTINCT FROM ek."partition" AND w.chunk IS NOT DISTINCT FROM ek.chunk AND ek.src = w.node)
)
SELECT "partition", CAST(chunk AS BIGINT) AS chunk, src, dst FROM kpairs
