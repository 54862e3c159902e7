SELECT client_id, name, surname, patronymic, sex FROM current_clients
