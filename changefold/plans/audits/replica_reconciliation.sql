WITH rebuilt AS (
    SELECT held.*
    FROM (
        SELECT seq, client_id AS touched, held FROM touches WHERE topic = 'companies' AND log_date < DATE '2024-03-15'
        UNION ALL SELECT seq, client_id, held FROM dump_touches WHERE topic = 'companies'
    )
    QUALIFY row_number() OVER (PARTITION BY touched ORDER BY seq DESC NULLS LAST) = 1 AND held IS NOT NULL
)
SELECT client_id,
       CASE WHEN r.company_id IS NULL THEN 'missing_in_replica' WHEN s.company_id IS NULL THEN 'missing_in_source'
            WHEN r.company_id <> s.company_id THEN 'company_differs' ELSE 'name_differs' END AS finding,
       r.company_id AS replica_company_id, r.company_name AS replica_company_name,
       s.company_id AS source_company_id, s.company_name AS source_company_name
FROM rebuilt r FULL JOIN company_extract s USING (client_id)
WHERE r.company_id IS DISTINCT FROM s.company_id OR r.company_name <> s.company_name
