-- Broken places of each capture job's graph.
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
e AS (
  SELECT DISTINCT src, dst, edge_type, edge_type = 'used' AS used,
         CASE edge_type WHEN 'used' THEN src ELSE dst END AS activity, CASE edge_type WHEN 'used' THEN dst ELSE src END AS entity
  FROM flat WHERE edge_type IN ('used', 'wasGeneratedBy')
),
j AS (SELECT job_id, 'task_' || substr(job_id, 5) || '_' AS t, 'attempt_' || substr(job_id, 5) || '_' AS a FROM capture_jobs),
je AS (
  SELECT job_id, e.*, starts_with(activity, 'attempt_') AS is_sum,
         starts_with(activity, 'attempt_') AND split_part(activity, '_', 4) = 'r' AS is_final
  FROM e JOIN j ON starts_with(activity, t) OR starts_with(activity, a)
),
act AS (SELECT job_id, activity, bool_or(used) AS used, bool_or(NOT used) AS generated, bool_or(is_sum) AS is_sum FROM je GROUP BY ALL),
c AS (SELECT job_id, count(*) AS activities, count(*) FILTER (NOT used) AS no_input, count(*) FILTER (is_sum AND NOT generated) AS no_output FROM act GROUP BY job_id),
l AS (SELECT job_id, count(DISTINCT entity) AS lost FROM je WHERE used AND is_sum AND entity NOT IN (SELECT entity FROM je WHERE NOT used) GROUP BY job_id),
u AS (SELECT job_id, count(DISTINCT entity) AS unused FROM je WHERE NOT used AND NOT is_final AND entity NOT IN (SELECT entity FROM je WHERE used) GROUP BY job_id),
r AS (
  SELECT job_id, coalesce(activities, 0) AS activities, coalesce(no_input, 0) AS no_input, coalesce(no_output, 0) AS no_output, coalesce(lost, 0) AS lost, coalesce(unused, 0) AS unused
  FROM j LEFT JOIN c USING (job_id) LEFT JOIN l USING (job_id) LEFT JOIN u USING (job_id)
)
SELECT *, activities > 0 AND no_input + no_output + lost + unused = 0 AS complete FROM r
