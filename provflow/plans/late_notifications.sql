-- Rows, late rows and largest lateness per (source, kafka_partition), in position order.
WITH d AS (SELECT DISTINCT ON (source, kafka_partition, "position") source, kafka_partition, "position", ts FROM prov_log),
r AS (
  SELECT *, max(epoch_us(ts)) OVER (PARTITION BY source, kafka_partition ORDER BY "position"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM d
)
SELECT source, kafka_partition, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE prev_max > epoch_us(ts))::BIGINT AS late_rows,
       coalesce(max(CASE WHEN prev_max > epoch_us(ts) THEN (prev_max - epoch_us(ts)) // 1000 END), 0)::BIGINT AS max_lateness_ms
FROM r GROUP BY source, kafka_partition
