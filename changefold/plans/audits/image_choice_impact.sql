WITH before_first AS (
    SELECT * FROM state_touches WHERE op IN ('c', 'r', 'u', 'd')
    QUALIFY row_number() OVER (PARTITION BY topic, client_id ORDER BY seq DESC) = 1 AND op <> 'd'
)
SELECT topic, client_id,
       CASE WHEN a.seq IS NULL THEN 'before_first_only' WHEN b.seq IS NULL THEN 'after_first_only' ELSE 'different' END
           AS finding,
       b.seq AS before_first_seq, a.seq AS after_first_seq
FROM before_first b FULL JOIN (FROM last_touches WHERE held IS NOT NULL) a USING (topic, client_id)
WHERE a.held IS DISTINCT FROM b.held
