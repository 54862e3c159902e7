SELECT o.company_id, count(DISTINCT client_id) AS paying_clients, sum(p.amount)::BIGINT AS turnover
FROM current_clients JOIN current_companies o USING (client_id) JOIN standing_payments p USING (client_id)
GROUP BY o.company_id
