WITH balances AS (
    SELECT client_id, amount, tm_ms, seq, step_no,
           coalesce(opening, 0) + sum(weight) OVER (PARTITION BY client_id, amount, tm_ms ORDER BY seq, step_no)
               AS balance
    FROM signed_rows
    LEFT JOIN (SELECT *, count(*) AS opening FROM payment_dump GROUP BY ALL) USING (client_id, amount, tm_ms)
    WHERE topic = 'payments'
)
SELECT client_id, amount, tm_ms, min(seq) FILTER (balance < 0) AS first_seq, min(balance)::BIGINT AS lowest_balance,
       last(balance ORDER BY seq, step_no)::BIGINT AS final_balance
FROM balances GROUP BY ALL HAVING min(balance) < 0
