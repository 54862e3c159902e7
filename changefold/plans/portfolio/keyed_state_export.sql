SELECT client_id, max(held.name) AS name, max(held.surname) AS surname, max(held.patronymic) AS patronymic,
       max(held.sex) AS sex, max(held.company_id) AS company_id, max(held.company_name) AS company_name,
       max(held.amount) AS amount, max(held.tm_ms) AS tm_ms, count(*) = 3 AS is_complete
FROM (FROM state_touches QUALIFY row_number() OVER (PARTITION BY topic, client_id ORDER BY seq DESC) = 1)
GROUP BY client_id
