SELECT client_id, company_id, company_name FROM declared_companies
