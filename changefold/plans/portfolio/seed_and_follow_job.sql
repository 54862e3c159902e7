WITH paid AS (
    SELECT client_id, name, surname, company_id, company_name, amount, tm_ms,
           row_number() OVER (PARTITION BY client_id ORDER BY tm_ms, amount) AS turn
    FROM payment_dump JOIN client_dump USING (client_id) LEFT JOIN company_dump USING (client_id)
),
shown AS (
    SELECT 1 AS publication, * FROM paid WHERE company_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 2 AS publication, client_id, name, surname, e.company_id, e.company_name, amount, tm_ms, turn
    FROM paid JOIN company_extract e USING (client_id)
    QUALIFY turn = max(turn) OVER (PARTITION BY client_id)
),
altered AS (
    SELECT * FROM shown
    QUALIFY (company_id, company_name, amount, tm_ms) IS DISTINCT FROM
            lag((company_id, company_name, amount, tm_ms)) OVER (PARTITION BY client_id ORDER BY publication, turn)
)
SELECT publication, row_number() OVER (PARTITION BY client_id ORDER BY publication, turn) AS change_no,
       CASE change_no WHEN 1 THEN '+I' ELSE '+U' END AS row_kind,
       client_id, name, surname, company_id, company_name, amount, tm_ms
FROM altered
