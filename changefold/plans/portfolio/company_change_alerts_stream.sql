SELECT seq, client_id, lag(held.company_id) OVER (PARTITION BY client_id ORDER BY seq) AS old_company_id,
       held.company_id AS new_company_id, held.company_name AS new_company_name,
       client.name AS name, client.surname AS surname
FROM moments WHERE run = 'cold' AND topic = 'companies'
QUALIFY old_company_id <> new_company_id
