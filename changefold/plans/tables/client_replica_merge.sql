SELECT client_id, name, surname, patronymic, sex, seq AS last_seq FROM current_clients
UNION ALL
SELECT client_id, name, surname, patronymic, sex, NULL FROM client_dump
WHERE client_id NOT IN (SELECT client_id FROM touches WHERE topic = 'clients')
