-- Every edge behind the results of '#halren', with the smallest number of edges from a result.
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
e AS (SELECT DISTINCT src, dst FROM flat),
walk(node, step) AS (
  SELECT DISTINCT src, 0 FROM e WHERE starts_with(src, 'attempt_') AND ends_with(src, '_#halren_out') AND src NOT IN (SELECT dst FROM e)
  UNION
  SELECT e.dst, step + 1 FROM walk JOIN e ON e.src = node WHERE step < 40
)
SELECT src, dst, CAST(min(step) AS BIGINT) AS step FROM e JOIN walk ON node = src GROUP BY src, dst
