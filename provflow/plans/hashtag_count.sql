-- Occurrences of each lowercased, unsanitized hashtag.
WITH l AS (SELECT DISTINCT ON (file, "offset") file, "offset", line FROM text_lines),
tok AS (SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l)
SELECT tag, count(*)::BIGINT AS n FROM (
  SELECT unnest(list_transform(list_filter(toks, lambda x: starts_with(x, '#')), lambda x: lower(replace(x, 'İ', 'i' || chr(775))))) AS tag FROM tok)
GROUP BY tag
