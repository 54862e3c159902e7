WITH began AS (
    SELECT * FROM touches WHERE held IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY seq, topic) = 1
),
completed AS (
    SELECT client_id, seq, topic, logged_ms
    FROM moments JOIN dated_records USING (topic, seq) WHERE run = 'cold' AND portfolio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY seq, topic) = 1
)
SELECT client_id, b.seq AS first_seq, c.seq AS completed_seq, c.topic AS completed_topic,
       c.logged_ms - b.logged_ms AS wait_ms
FROM began b JOIN completed c USING (client_id)
