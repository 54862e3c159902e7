SELECT DISTINCT seq, client_id, (sum(weight) OVER so_far)::BIGINT AS net_payments,
       (sum(weight * amount::BIGINT) OVER so_far)::BIGINT AS net_amount
FROM signed_rows WHERE topic = 'payments' WINDOW so_far AS (PARTITION BY client_id ORDER BY seq)
