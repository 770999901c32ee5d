-- Distinct (tag, file, offset): every line yields each of its sanitized, lowercased hashtags.
WITH l AS (SELECT DISTINCT ON (file, "offset") file, "offset", line FROM text_lines),
tok AS (SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l),
tags AS (SELECT file, "offset", list_transform(list_filter(toks, lambda x: starts_with(x, '#')), lambda x: lower(replace(replace(replace(x, '"', ''), '\', ''), 'İ', 'i' || chr(775)))) AS tags FROM tok)
SELECT DISTINCT tag, file, "offset" FROM (SELECT file, "offset", unnest(tags) AS tag FROM tags)
