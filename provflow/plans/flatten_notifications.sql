-- One row per edge or group member (both ids present) of the accepted records.
WITH obj AS (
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
)
SELECT source, kafka_partition, "position", CAST(member AS INTEGER) AS member, src, dst, edge_type, "partition" FROM flat
