SELECT company_id, row_number() OVER (PARTITION BY company_id ORDER BY total_amount DESC, client_id)::INTEGER AS place,
       client_id, name, surname, payments, total_amount
FROM (
    SELECT o.company_id, client_id, c.name, c.surname, count(*) AS payments, sum(p.amount)::BIGINT AS total_amount
    FROM current_clients c JOIN current_companies o USING (client_id) JOIN standing_payments p USING (client_id)
    GROUP BY ALL
)
QUALIFY place <= 3
