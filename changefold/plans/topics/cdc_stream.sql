SELECT seq, op, coalesce(side, 'none') AS side, image.client_id, image.amount, image.tm_ms
FROM envelopes LEFT JOIN images USING (topic, seq) WHERE topic = 'payments'
