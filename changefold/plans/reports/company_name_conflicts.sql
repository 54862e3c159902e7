SELECT company_id, count(*) AS name_count, sum(holders)::BIGINT AS clients,
       first(company_name ORDER BY holders DESC, last_seq DESC) AS main_name,
       (sum(holders) - max(holders))::BIGINT AS clients_off
FROM (SELECT company_id, company_name, count(*) AS holders, max(seq) AS last_seq FROM current_companies GROUP BY ALL)
GROUP BY company_id HAVING count(*) > 1
