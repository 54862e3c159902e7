SELECT client_id, company_id, company_name AS member_company_name, directory_company_name
FROM current_companies
JOIN (
    SELECT image.company_id, arg_max(image.company_name, seq) AS directory_company_name
    FROM changes WHERE topic = 'companies' AND op <> 'd' GROUP BY ALL
) USING (company_id)
