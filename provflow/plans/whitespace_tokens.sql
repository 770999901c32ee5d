-- Unsanitized whitespace tokens with their 0-based positions.
WITH l AS (SELECT DISTINCT ON (file, "offset") file, "offset", line FROM text_lines),
tok AS (SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l)
SELECT file, "offset", CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT file, "offset", unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM tok)
