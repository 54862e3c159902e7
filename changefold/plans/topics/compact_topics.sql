SELECT topic, seq, partition_no, log_offset, msg_key FROM records
QUALIFY msg_key IS NULL
     OR row_number() OVER (PARTITION BY topic, partition_no, msg_key ORDER BY log_offset DESC, seq) = 1
        AND msg_value IS NOT NULL
