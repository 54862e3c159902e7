SELECT topic, partition_no,
       lag(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) + 1 AS first_missing,
       log_offset - 1 AS last_missing, log_offset - first_missing AS missing_count
FROM first_deliveries QUALIFY missing_count > 0
