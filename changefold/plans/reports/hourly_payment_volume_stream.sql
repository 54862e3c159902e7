SELECT ((tm_ms::HUGEINT - (tm_ms % 3600000 + 3600000) % 3600000) // 3600000)::BIGINT AS epoch_hour,
       sum(weight)::BIGINT AS net_payments, sum(weight * amount::BIGINT)::BIGINT AS net_amount
FROM signed_rows WHERE topic = 'payments' GROUP BY epoch_hour HAVING net_payments <> 0 OR net_amount <> 0
