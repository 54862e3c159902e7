WITH upserted_clients AS (
    SELECT held.* FROM table_touches WHERE topic = 'clients'
    QUALIFY row_number() OVER (PARTITION BY table_touches.client_id ORDER BY seq DESC) = 1 AND held IS NOT NULL
)
SELECT client_id, c.name, c.surname, o.company_id, o.company_name, p.amount, p.tm_ms
FROM upserted_clients c JOIN declared_companies o USING (client_id) JOIN standing_payments p USING (client_id)
