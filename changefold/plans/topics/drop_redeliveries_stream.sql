SELECT topic, partition_no, log_offset, seq, msg_key FROM first_deliveries
