-- Occurrences of each unsanitized whitespace token.
WITH l AS (SELECT DISTINCT ON (file, "offset") file, "offset", line FROM text_lines),
tok AS (SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l)
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(toks) AS word FROM tok) GROUP BY word
