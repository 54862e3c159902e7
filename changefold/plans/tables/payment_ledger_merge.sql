SELECT client_id, amount, tm_ms, sum(weight)::BIGINT AS copies
FROM (
    SELECT client_id, amount, tm_ms, 1 AS weight FROM payment_dump
    UNION ALL
    SELECT client_id, amount, tm_ms, weight FROM signed_rows JOIN first_deliveries USING (topic, seq)
    WHERE topic = 'payments'
)
GROUP BY ALL HAVING sum(weight) > 0
