WITH endings AS (
    SELECT run, portfolio.* FROM moments WHERE run IN ('table', 'state')
    QUALIFY row_number() OVER (PARTITION BY run, moments.client_id ORDER BY seq DESC, topic DESC) = 1
        AND portfolio IS NOT NULL
)
SELECT client_id, CASE WHEN t.run IS NULL THEN 'state_only' ELSE 'different' END AS finding,
       nullif(concat_ws(',', CASE WHEN t.name <> s.name THEN 'name' END,
                             CASE WHEN t.surname <> s.surname THEN 'surname' END,
                             CASE WHEN t.company_id <> s.company_id THEN 'company_id' END,
                             CASE WHEN t.company_name <> s.company_name THEN 'company_name' END,
                             CASE WHEN t.amount <> s.amount THEN 'amount' END,
                             CASE WHEN t.tm_ms <> s.tm_ms THEN 'tm_ms' END), '') AS differing
FROM (FROM endings WHERE run = 'table') t FULL JOIN (FROM endings WHERE run = 'state') s USING (client_id)
WHERE t.run IS NULL OR s.run IS NULL OR differing IS NOT NULL
