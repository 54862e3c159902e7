SELECT client_id, c.name, c.surname, c.patronymic, c.sex, o.company_id, o.company_name
FROM current_clients c JOIN current_companies o USING (client_id)
