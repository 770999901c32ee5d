-- 0-based rank of each distinct line within its file by offset, and that rank modulo 3.
WITH l AS (SELECT DISTINCT ON (file, "offset") file, "offset", line FROM text_lines),
tok AS (SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l)
SELECT file, "offset", call_no, CAST(call_no % 3 AS INTEGER) AS "partition" FROM (
  SELECT file, "offset", (row_number() OVER (PARTITION BY file ORDER BY "offset") - 1)::BIGINT AS call_no FROM l)
