WITH sent AS (
    SELECT *, count(DISTINCT partition_no) OVER (PARTITION BY topic, client_id) AS partition_count FROM touches
    QUALIFY row_number() OVER (PARTITION BY topic, client_id ORDER BY logged_at DESC, seq DESC) = 1
)
SELECT topic, client_id, a.seq AS arrival_seq, s.seq AS sent_seq, partition_count
FROM last_touches a JOIN sent s USING (topic, client_id) WHERE a.held IS DISTINCT FROM s.held
