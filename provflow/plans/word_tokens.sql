-- Lowercased ASCII word pieces with their 0-based positions.
WITH l AS (SELECT DISTINCT ON (file, "offset") file, "offset", line FROM text_lines),
tok AS (SELECT file, "offset", line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM l),
w AS (SELECT file, "offset", list_filter(regexp_split_to_array(lower(replace(line, 'İ', 'i' || chr(775))), '[^a-z0-9_]+'), lambda x: x <> '') AS ws FROM l)
SELECT file, "offset", CAST(pos AS INTEGER) AS pos, word FROM (
  SELECT file, "offset", unnest(ws) AS word, unnest(range(len(ws))) AS pos FROM w)
