WITH RECURSIVE pairs AS (
    SELECT op, before.company_id AS one, after.company_id AS other FROM changes WHERE topic = 'companies'
    UNION SELECT op, after.company_id, before.company_id FROM changes WHERE topic = 'companies'
),
-- The lowest company of a group has no lower neighbour, so only such companies need to spread their id.
reached AS (
    SELECT one AS company_id, one AS origin FROM pairs WHERE one IS NOT NULL
    GROUP BY one HAVING count(*) FILTER (op = 'u' AND other < one) = 0
    UNION
    SELECT other, origin FROM reached JOIN pairs ON one = company_id WHERE op = 'u' AND other > origin
)
SELECT company_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY company_id
