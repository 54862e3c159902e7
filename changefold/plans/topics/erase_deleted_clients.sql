WITH erased AS (SELECT client_id FROM last_touches WHERE topic = 'clients' AND op = 'd'),
fates AS (
    SELECT CASE topic WHEN 'clients' THEN 'client_topic' WHEN 'companies' THEN 'company_topic' ELSE 'payment_topic' END
               AS table_name,
           reason IS NULL AND (before.client_id IN (FROM erased) OR after.client_id IN (FROM erased))
               OR msg_key IN (SELECT '{"clientId":' || client_id || '}' FROM erased) AS goes,
           octet_length(msg_value) AS value_bytes
    FROM decoded
    UNION ALL SELECT 'client_dump', client_id IN (FROM erased), 0 FROM client_dump
    UNION ALL SELECT 'company_dump', client_id IN (FROM erased), 0 FROM company_dump
    UNION ALL SELECT 'payment_dump', client_id IN (FROM erased), 0 FROM payment_dump
    UNION ALL SELECT 'company_extract', client_id IN (FROM erased), 0 FROM company_extract
)
SELECT table_name, count(*) FILTER (goes) AS rows_erased, count(f.table_name) FILTER (goes IS NOT TRUE) AS rows_kept,
       coalesce(sum(value_bytes) FILTER (goes IS NOT TRUE), 0)::BIGINT AS kept_value_bytes
FROM (SELECT unnest(['client_topic', 'company_topic', 'payment_topic', 'client_dump', 'company_dump', 'payment_dump',
                     'company_extract']) AS table_name)
LEFT JOIN fates f USING (table_name) GROUP BY table_name
