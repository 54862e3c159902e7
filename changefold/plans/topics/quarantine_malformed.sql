SELECT topic, seq, partition_no, log_offset, octet_length(msg_value)::INTEGER AS value_bytes, reason
FROM decoded WHERE reason IS NOT NULL
