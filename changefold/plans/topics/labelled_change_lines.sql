WITH shown AS (
    SELECT CASE topic WHEN 'clients' THEN 'Client' WHEN 'companies' THEN 'Companies' ELSE 'Payments' END AS label,
           CASE op WHEN 'c' THEN '+I' WHEN 'u' THEN '+U' ELSE '-D' END AS row_kind,
           concat_ws(', ', held.client_id, held.name, held.surname,
                     CASE WHEN topic = 'clients' THEN coalesce(held.patronymic, 'null') END, held.sex,
                     held.company_id, held.company_name, held.amount, held.tm_ms) AS body
    FROM state_touches WHERE op IN ('c', 'u', 'd')
)
SELECT label,
       label || '> ' || row_kind
           || '[' || replace(replace(replace(body, '\', '\\'), chr(10), '\n'), chr(13), '\r') || ']' AS line
FROM shown
