SELECT client_id, CASE WHEN b.company_id IS NULL THEN 'c' WHEN a.company_id IS NULL THEN 'd' ELSE 'u' END AS op,
       b.company_id AS before_company_id, b.company_name AS before_company_name,
       a.company_id AS after_company_id, a.company_name AS after_company_name
FROM company_dump b FULL JOIN company_extract a USING (client_id)
WHERE b.company_id IS DISTINCT FROM a.company_id OR b.company_name <> a.company_name
