-- Every record classified by shape, with envelope fields and reject reasons.
WITH c0 AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM prov_log
),
c1 AS (
  SELECT *,
    CASE
      WHEN j IS NULL THEN 'reject'
      WHEN json_type(j, '$.group') = 'ARRAY' THEN 'group'
      WHEN j->>'id' IS NOT NULL AND j->>'nodeType' IS NOT NULL THEN 'node'
      WHEN j->>'sourceId' IS NOT NULL AND j->>'destId' IS NOT NULL AND j->>'edgeType' IS NOT NULL THEN 'edge'
      ELSE 'reject' END AS shape
  FROM c0
),
c2 AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null'
      WHEN trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = '' THEN 'blank'
      WHEN j IS NULL THEN 'bad_json'
      WHEN shape = 'reject' THEN 'missing_field' END AS reject_reason
  FROM c1
)
SELECT source, kafka_partition, "position", ts, shape,
  CASE WHEN shape = 'edge' THEN j->>'sourceId' END AS source_id,
  CASE WHEN shape = 'edge' THEN j->>'destId' END AS dest_id,
  CASE WHEN shape IN ('edge', 'group') THEN j->>'edgeType' END AS edge_type,
  CASE WHEN shape IN ('edge', 'group') THEN j->>'partition' END AS "partition",
  CASE WHEN shape = 'group' THEN CAST(json_array_length(j, '$.group') AS INTEGER) END AS n_members,
  CASE WHEN shape = 'node' THEN j->>'id' END AS node_id,
  reject_reason
FROM c2
