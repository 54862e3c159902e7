WITH moves AS (
    SELECT topic, seq, held.company_id AS destination,
           lag(held.company_id) OVER (PARTITION BY client_id ORDER BY seq NULLS FIRST) AS origin
    FROM runs WHERE run = 'warm' AND topic = 'companies' QUALIFY origin IS DISTINCT FROM destination
),
days AS (
    SELECT company_id, log_date, count(*) FILTER (company_id = destination) AS arrivals,
           count(*) FILTER (company_id = origin) AS departures
    FROM (SELECT *, unnest([origin, destination]) AS company_id FROM moves) JOIN dated_records USING (topic, seq)
    WHERE company_id IS NOT NULL GROUP BY ALL
)
SELECT company_id, log_date, arrivals, departures,
       (coalesce(opening, 0) + sum(arrivals - departures) OVER (PARTITION BY company_id ORDER BY log_date))::BIGINT
           AS headcount
FROM days LEFT JOIN (SELECT company_id, count(*) AS opening FROM company_dump GROUP BY ALL) USING (company_id)
