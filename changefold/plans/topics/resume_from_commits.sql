SELECT topic, d.partition_no, d.log_offset, seq, op
FROM first_deliveries d
LEFT JOIN (FROM positions WHERE group_name = topic || '-group') USING (topic, partition_no)
LEFT JOIN envelopes USING (topic, seq)
WHERE next_offset IS NULL OR d.log_offset >= next_offset
