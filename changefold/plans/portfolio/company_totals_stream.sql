SELECT o.company_id, count(*) AS portfolios, sum(p.amount)::BIGINT AS total_amount, max(p.amount) AS max_amount
FROM current_clients c JOIN current_companies o USING (client_id) JOIN current_payments p USING (client_id)
GROUP BY o.company_id
