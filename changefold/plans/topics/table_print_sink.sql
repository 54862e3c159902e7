WITH steps AS (
    SELECT topic, held, lag(held) OVER (PARTITION BY topic, client_id ORDER BY seq) AS earlier
    FROM table_touches QUALIFY held IS DISTINCT FROM earlier
),
table_changes AS (
    SELECT topic, CASE WHEN held IS NULL THEN '-D' ELSE '-U' END AS row_kind, earlier.*
    FROM steps WHERE earlier IS NOT NULL
    UNION ALL
    SELECT topic, CASE WHEN earlier IS NULL THEN '+I' ELSE '+U' END, held.* FROM steps WHERE held IS NOT NULL
),
shown AS (
    SELECT CASE topic WHEN 'clients' THEN 'Client' WHEN 'companies' THEN 'Companies' ELSE 'Payments' END AS label,
           row_kind,
           concat_ws(', ', client_id, name, surname, CASE WHEN topic = 'clients' THEN coalesce(patronymic, 'null') END,
                     sex, company_id, company_name, amount, tm_ms) AS body
    FROM table_changes
    UNION ALL
    SELECT 'Portfolio', row_kind, concat_ws(', ', client_id, name, surname, company_id, company_name, amount, tm_ms)
    FROM portfolio_changes WHERE run = 'table'
)
SELECT label,
       label || '> ' || row_kind
           || '[' || replace(replace(replace(body, '\', '\\'), chr(10), '\n'), chr(13), '\r') || ']' AS line
FROM shown
