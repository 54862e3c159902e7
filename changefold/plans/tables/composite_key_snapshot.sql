WITH steps AS (
    SELECT seq, op <> 'd' AS stores, image.* FROM changes WHERE topic = 'payments'
    UNION ALL
    SELECT seq, false, before.* FROM changes
    WHERE topic = 'payments' AND op = 'u' AND (before.client_id <> after.client_id OR before.tm_ms <> after.tm_ms)
)
SELECT client_id, tm_ms, amount, seq AS last_seq FROM steps
QUALIFY row_number() OVER (PARTITION BY client_id, tm_ms ORDER BY seq DESC) = 1 AND stores
