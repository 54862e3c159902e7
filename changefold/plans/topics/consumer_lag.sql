SELECT group_name, topic, partition_no, next_offset, max(log_offset) + 1 AS end_offset,
       count(DISTINCT log_offset) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS unread,
       min(logged_ms) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS oldest_unread_ms
FROM (SELECT DISTINCT group_name, topic FROM offset_commits)
JOIN dated_records USING (topic)
LEFT JOIN positions USING (group_name, topic, partition_no)
GROUP BY ALL
