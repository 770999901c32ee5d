-- Occurrences of each tag of 'firehose.log' with and without that file.
WITH l AS (SELECT DISTINCT ON (file, "offset") file, "offset", line FROM text_lines),
tok AS (SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l),
tags AS (SELECT file, "offset", list_transform(list_filter(toks, lambda x: starts_with(x, '#')), lambda x: lower(replace(replace(replace(x, '"', ''), '\', ''), 'İ', 'i' || chr(775)))) AS tags FROM tok),
t AS (SELECT file, unnest(tags) AS tag FROM tags)
SELECT tag, count(*) AS n_before, count(*) FILTER (file <> 'firehose.log') AS n_after
FROM t GROUP BY tag HAVING n_before > n_after
