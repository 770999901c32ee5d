-- Per capture job: deduplicated edge and group notifications, and those not in the partition that the
-- job's fixed partition or strategy requires (or, on the topic, not in their own topic partition).
WITH d AS (
  SELECT source, value,
         arg_min(kafka_partition, (kafka_partition IS NOT NULL, kafka_partition, "position")) AS kafka_partition
  FROM prov_log WHERE value IS NOT NULL GROUP BY source, value
),
o AS (
  SELECT kafka_partition, value::JSON AS j FROM d
  WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
msg AS (
  SELECT kafka_partition, j->>'partition' AS env_partition, j->>'edgeType' AS edge_type,
         CASE WHEN json_type(j, '$.group') = 'ARRAY' THEN json_extract(j, '$.group[0]') ELSE j END AS first_edge,
         json_type(j, '$.group') = 'ARRAY' AS is_group
  FROM o
  WHERE json_type(j, '$.group') = 'ARRAY' OR (j->>'sourceId' IS NOT NULL AND j->>'destId' IS NOT NULL)
),
act AS (
  SELECT kafka_partition, env_partition,
         CASE WHEN edge_type = 'used' THEN first_edge->>'sourceId'
              WHEN edge_type = 'wasGeneratedBy' THEN first_edge->>'destId' END AS activity
  FROM msg
),
jm AS (
  SELECT *, CASE WHEN regexp_matches(activity, '^(task|attempt)_[^_]*_[^_]*_')
                 THEN 'job_' || regexp_extract(activity, '^(task|attempt)_([^_]*_[^_]*)_', 2) END AS job_id
  FROM act
),
checked AS (
  SELECT jm.job_id,
    coalesce(
      (CASE
        WHEN c.fixed_partition >= 0 THEN TRY_CAST(env_partition AS INTEGER) = c.fixed_partition
        WHEN c.strategy = 'horizontal' THEN TRY_CAST(env_partition AS INTEGER) =
             CASE WHEN starts_with(activity, 'task_') THEN 0 WHEN contains(activity, '_m_') THEN 1 ELSE 2 END
        WHEN c.strategy = 'random' THEN TRY_CAST(env_partition AS INTEGER) BETWEEN 0 AND c.n_partitions - 1
        ELSE false
      END)
      AND (jm.kafka_partition IS NULL OR TRY_CAST(env_partition AS INTEGER) = jm.kafka_partition),
      false) AS ok
  FROM jm JOIN capture_jobs c ON c.job_id = jm.job_id
)
SELECT c.job_id,
       coalesce(count(k.job_id), 0)::BIGINT AS messages,
       coalesce(count(k.job_id) FILTER (WHERE NOT k.ok), 0)::BIGINT AS mismatched
FROM capture_jobs c LEFT JOIN checked k ON k.job_id = c.job_id
GROUP BY c.job_id
