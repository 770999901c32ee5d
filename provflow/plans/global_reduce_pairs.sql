-- Root-to-leaf pairs of the distinct parsed pairs, minus map-call roots.
WITH RECURSIVE p0 AS (
  SELECT seq, origin, ts, line, trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t FROM pair_log
),
p1 AS (
  SELECT *, substr(t, 2, greatest(length(t) - 2, 0)) AS inner_t,
         starts_with(t, '{') AS is_json,
         CASE WHEN starts_with(t, '{') AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS jo
  FROM p0
),
p2 AS (
  SELECT *, strpos(inner_t, ', ') AS sep FROM p1
),
p3 AS (
  SELECT *,
    CASE
      WHEN line IS NULL OR t = '' THEN 'blank'
      WHEN is_json AND jo IS NULL THEN 'bad_json'
      WHEN is_json AND (jo->>'sourceId' IS NULL OR jo->>'destId' IS NULL) THEN 'missing_field'
      WHEN NOT is_json AND NOT (starts_with(t, '<') AND ends_with(t, '>') AND length(t) >= 2 AND sep > 1
                                AND length(substr(inner_t, sep + 2)) > 0) THEN 'no_separator'
    END AS reason
  FROM p2
),
parsed AS (
  SELECT seq, origin, ts, line, reason IS NULL AS ok, reason,
    CASE WHEN reason IS NULL THEN (CASE WHEN is_json THEN jo->>'sourceId' ELSE substr(inner_t, 1, sep - 1) END) END AS src,
    CASE WHEN reason IS NULL THEN (CASE WHEN is_json THEN jo->>'destId' ELSE substr(inner_t, sep + 2) END) END AS dst
  FROM p3
),
flat AS (SELECT src, dst FROM parsed WHERE ok),
e AS (SELECT DISTINCT src, dst FROM flat),
walk(root, node) AS (
  SELECT DISTINCT src, src FROM e WHERE src NOT IN (SELECT dst FROM e)
  UNION
  SELECT w.root, e.dst FROM walk w JOIN e ON e.src = w.node
),
pairs AS (SELECT DISTINCT root AS src, node AS dst FROM walk WHERE root <> node AND node NOT IN (SELECT src FROM e))
SELECT src, dst FROM pairs WHERE NOT (starts_with(src, 'task_') AND contains(src, '_m_'))
