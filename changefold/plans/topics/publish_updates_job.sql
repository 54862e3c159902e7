SELECT topic, 'u' AS op, unnest(['before', 'after']) AS side, * EXCLUDE (topic)
FROM (
    SELECT 'companies' AS topic, * FROM company_extract
    UNION ALL BY NAME SELECT 'payments' AS topic, * FROM payment_dump
)
