WITH joined AS (
    SELECT seq, topic, client_id,
           CASE WHEN client IS NOT NULL AND company IS NOT NULL THEN
               {name: client.name, surname: client.surname, patronymic: client.patronymic, sex: client.sex,
                company_id: company.company_id, company_name: company.company_name} END AS later
    FROM moments WHERE run = 'cold' AND topic <> 'payments'
)
SELECT seq, topic, CASE WHEN earlier IS NULL THEN '+I' WHEN later IS NULL THEN '-D' ELSE '+U' END AS row_kind,
       client_id, unnest(coalesce(later, earlier))
FROM (SELECT *, lag(later) OVER (PARTITION BY client_id ORDER BY seq, topic) AS earlier FROM joined)
WHERE later IS DISTINCT FROM earlier
