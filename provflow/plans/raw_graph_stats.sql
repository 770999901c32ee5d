-- Size of the captured graph: distinct ids, edges, messages, groups, grouped edges.
WITH o AS (
  SELECT value::JSON AS j FROM prov_log WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
m AS (
  SELECT j, coalesce(json_type(j, '$.group') = 'ARRAY', false) AS is_group FROM o
  WHERE json_type(j, '$.group') = 'ARRAY' OR (j->>'sourceId' IS NOT NULL AND j->>'destId' IS NOT NULL)
),
mem AS (
  SELECT json_extract(j, '$.group[' || i || ']') AS e FROM (
    SELECT j, unnest(range(CAST(json_array_length(j, '$.group') AS BIGINT))) AS i FROM m WHERE is_group)
  UNION ALL
  SELECT j FROM m WHERE NOT is_group
),
ids AS (SELECT e->>'sourceId' AS id FROM mem UNION SELECT e->>'destId' FROM mem)
SELECT (SELECT count(*) FROM ids WHERE id IS NOT NULL)::BIGINT AS nodes,
       (SELECT count(*) FROM mem)::BIGINT AS edges,
       (SELECT count(*) FROM m)::BIGINT AS messages,
       (SELECT count(*) FROM m WHERE is_group)::BIGINT AS groups,
       (SELECT coalesce(sum(json_array_length(j, '$.group')), 0) FROM m WHERE is_group)::BIGINT AS grouped_edges
