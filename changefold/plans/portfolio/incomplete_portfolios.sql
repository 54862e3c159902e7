SELECT client_id,
       coalesce(max(status) FILTER (topic = 'clients'), 'never') AS client_status,
       coalesce(max(status) FILTER (topic = 'companies'), 'never') AS company_status,
       coalesce(max(status) FILTER (topic = 'payments'), 'never') AS payment_status,
       max(seq) AS last_seq
FROM (SELECT *, CASE WHEN held IS NULL THEN 'removed' ELSE 'present' END AS status FROM last_touches)
GROUP BY client_id HAVING count(held) IN (1, 2)
