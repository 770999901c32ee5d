-- One row per distinct (source, value): the occurrence with the smallest (kafka_partition, position).
SELECT source, value, arg_min(kafka_partition, (kafka_partition IS NOT NULL, kafka_partition, "position")) AS kafka_partition,
       arg_min("position", (kafka_partition IS NOT NULL, kafka_partition, "position")) AS "position",
       arg_min(ts, (kafka_partition IS NOT NULL, kafka_partition, "position")) AS ts
FROM prov_log WHERE value IS NOT NULL GROUP BY source, value
