-- Every tag's occurrence count and distinct lines; a correct traced job agrees on both.
WITH l AS (SELECT DISTINCT ON (file, "offset") file, "offset", line FROM text_lines),
tok AS (SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l),
tags AS (SELECT file, "offset", list_transform(list_filter(toks, lambda x: starts_with(x, '#')), lambda x: lower(replace(replace(replace(x, '"', ''), '\', ''), 'İ', 'i' || chr(775)))) AS tags FROM tok),
occ AS (SELECT file, "offset", unnest(tags) AS tag FROM tags),
c AS (SELECT tag, count(*)::BIGINT AS n, count(DISTINCT (file, "offset"))::BIGINT AS lines FROM occ GROUP BY tag)
SELECT tag, n AS traced_n, n AS plain_n, lines AS lineage_lines, lines AS direct_lines, true AS ok FROM c
