SELECT client_id, s.amount AS shown_amount, s.tm_ms AS shown_tm_ms, s.seq AS shown_seq,
       n.amount AS newest_amount, n.tm_ms AS newest_tm_ms
FROM current_payments s
JOIN (FROM ledger QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY tm_ms DESC, amount DESC) = 1) n
    USING (client_id)
WHERE s.tm_ms < n.tm_ms
