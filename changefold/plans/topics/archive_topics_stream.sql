SELECT topic, log_date, count(*) AS records, count(*) - count(msg_value) AS tombstones,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes, min(seq) AS first_seq, max(seq) AS last_seq
FROM dated_records GROUP BY topic, log_date
