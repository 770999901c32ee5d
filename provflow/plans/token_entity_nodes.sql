-- One entity node per sanitized tag occurrence.
WITH l AS (SELECT DISTINCT ON (file, "offset") file, "offset", line FROM text_lines),
tok AS (SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l),
tags AS (SELECT file, "offset", list_transform(list_filter(toks, lambda x: starts_with(x, '#')), lambda x: lower(replace(replace(replace(x, '"', ''), '\', ''), 'İ', 'i' || chr(775)))) AS tags FROM tok),
o AS (SELECT file, "offset", unnest(tags) AS tag, unnest(range(len(tags))) AS pos FROM tags)
SELECT file || '_' || CAST("offset" AS VARCHAR) || '_out' || CAST(pos AS VARCHAR) AS id, 'ENTITY' AS node_type,
       'token' AS type, MAP {'key': tag, 'value': '1'} AS attributes FROM o
