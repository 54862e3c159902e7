SELECT topic, seq, client_id,
       CASE WHEN op = 'c' THEN 'already_stored' WHEN earlier IS NULL THEN 'no_stored_row' ELSE 'stale_before' END
           AS finding,
       previous_seq
FROM (
    SELECT *, lag(held) OVER by_client AS earlier, lag(seq) OVER by_client AS previous_seq
    FROM touches WHERE topic <> 'payments' WINDOW by_client AS (PARTITION BY topic, client_id ORDER BY seq)
)
WHERE op = 'c' AND earlier IS NOT NULL
   OR op IN ('u', 'd') AND before.client_id = client_id AND before IS DISTINCT FROM earlier
