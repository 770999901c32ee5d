-- Records in and out of every task, and its share of its job and stage.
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
e AS (SELECT src, dst, edge_type, min(ts) AS ts, CASE edge_type WHEN 'used' THEN src ELSE dst END AS activity
      FROM flat WHERE edge_type IN ('used', 'wasGeneratedBy') GROUP BY ALL),
p AS (SELECT *, regexp_extract(activity, '^(task|attempt)_([^_]*_[^_]*)_([mr])_([^_]*)_', ['kind', 'run', 'side', 'task']) AS x FROM e),
s AS (SELECT *, CASE x.kind || x.side WHEN 'taskm' THEN 'map' WHEN 'attemptm' THEN 'partial' WHEN 'attemptr' THEN 'final' END AS stage FROM p),
t AS (
  SELECT 'job_' || x.run AS job_id, stage, x.task AS task, count(DISTINCT activity) AS calls, count(*) FILTER (edge_type = 'used') AS records_in,
         count(*) FILTER (edge_type <> 'used') AS records_out, min(ts) AS first_ts, max(ts) AS last_ts
  FROM s WHERE stage IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, records_in / nullif(avg(records_in) OVER (PARTITION BY job_id, stage), 0) AS skew FROM t
