SELECT client_id, c.name, c.surname, o.company_id, o.company_name, p.amount, p.tm_ms
FROM current_clients c JOIN current_companies o USING (client_id) JOIN current_payments p USING (client_id)
