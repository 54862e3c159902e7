SELECT topic, 'c' AS op, false AS has_before, * EXCLUDE (topic)
FROM (
    SELECT 'clients' AS topic, * FROM client_dump
    UNION ALL BY NAME SELECT 'companies' AS topic, * FROM company_dump
    UNION ALL BY NAME SELECT 'payments' AS topic, * FROM payment_dump
)
