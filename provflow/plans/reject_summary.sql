-- Records and distinct payloads per source and category.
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
),
c3 AS (SELECT *, CASE WHEN shape = 'reject' THEN 'reject:' || reject_reason
                      WHEN shape IN ('edge', 'group') AND (j->>'edgeType' IS NULL OR j->>'edgeType' NOT IN ('used', 'wasGeneratedBy')) THEN 'other_type'
                      ELSE shape END AS category FROM c2)
SELECT source, category, count(*)::BIGINT AS records, count(DISTINCT value)::BIGINT AS payloads FROM c3 GROUP BY source, category
