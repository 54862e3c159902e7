SELECT p.*, CASE WHEN t.seq IS NULL THEN d.company_id ELSE t.held.company_id END AS company_id,
       CASE WHEN t.seq IS NULL THEN d.company_name ELSE t.held.company_name END AS company_name
FROM ledger p
LEFT JOIN company_dump d ON d.client_id = p.client_id
LEFT JOIN (FROM touches WHERE topic = 'companies') t ON t.client_id = p.client_id AND t.logged_ms <= p.tm_ms
QUALIFY row_number() OVER (PARTITION BY p.client_id, p.amount, p.tm_ms ORDER BY t.logged_at DESC, t.seq DESC) = 1
