SELECT topic, d.log_date, count(*) AS records,
       count(*) FILTER (d.reason = 'tombstone') AS tombstones,
       count(*) FILTER (d.reason <> 'tombstone') AS malformed,
       count(*) FILTER (d.reason IS NULL AND c.op IS NULL) AS unusable,
       count(*) FILTER (c.op = 'c') AS inserts,
       count(*) FILTER (c.op = 'r') AS snapshot_reads,
       count(*) FILTER (c.op = 'u') AS updates,
       count(*) FILTER (c.op = 'd') AS deletes,
       count(*) FILTER (c.op = 'u' AND c.before IS NOT DISTINCT FROM c.after) AS noop_updates,
       count(*) FILTER (rekey) AS rekeys,
       count(DISTINCT image.client_id) AS changed_clients
FROM decoded d LEFT JOIN changes c USING (topic, seq) GROUP BY topic, d.log_date
