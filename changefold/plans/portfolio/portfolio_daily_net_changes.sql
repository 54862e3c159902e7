WITH day_ends AS (
    SELECT d.log_date, client_id, topic, held
    FROM (SELECT DISTINCT client_id, log_date FROM touches) d JOIN touches t USING (client_id)
    WHERE t.log_date <= d.log_date
    QUALIFY row_number() OVER (PARTITION BY d.log_date, client_id, topic ORDER BY seq DESC) = 1
),
days AS (
    SELECT log_date, client_id,
           CASE WHEN count(held) = 3 THEN
               {name: max(held.name), surname: max(held.surname), company_id: max(held.company_id),
                company_name: max(held.company_name), amount: max(held.amount), tm_ms: max(held.tm_ms)} END AS today
    FROM day_ends GROUP BY log_date, client_id
)
SELECT log_date, CASE WHEN earlier IS NULL THEN '+I' WHEN today IS NULL THEN '-D' ELSE '+U' END AS row_kind,
       client_id, unnest(coalesce(today, earlier))
FROM (SELECT *, lag(today) OVER (PARTITION BY client_id ORDER BY log_date) AS earlier FROM days)
WHERE today IS DISTINCT FROM earlier
