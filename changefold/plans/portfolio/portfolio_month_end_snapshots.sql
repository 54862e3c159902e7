WITH month_ends AS (
    SELECT as_of, client_id, held
    FROM (SELECT *, unnest([DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31']) AS as_of FROM touches)
    WHERE log_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, client_id, topic ORDER BY seq DESC) = 1
)
SELECT as_of, client_id, max(held.name) AS name, max(held.surname) AS surname, max(held.company_id) AS company_id,
       max(held.company_name) AS company_name, max(held.amount) AS amount, max(held.tm_ms) AS tm_ms
FROM month_ends GROUP BY as_of, client_id HAVING count(held) = 3
