-- Per envelope partition: compact-JSON bytes of accepted notifications (repeats included), their
-- megabytes, the milliseconds between the first and last one, and megabytes per second.
WITH o AS (
  SELECT ts, value::JSON AS j, value FROM prov_log
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
acc AS (SELECT ts, j->>'partition' AS "partition", strlen(json(value)) AS nbytes FROM o
        WHERE j->>'edgeType' IN ('used', 'wasGeneratedBy')),
per AS (
  SELECT "partition", sum(nbytes)::BIGINT AS bytes,
         ((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000)::BIGINT AS ms
  FROM acc GROUP BY "partition"
)
SELECT "partition", bytes, bytes / 1000000.0 AS mb, ms,
       CASE WHEN ms > 0 THEN bytes / (1000.0 * ms) END AS mb_per_s
FROM per
