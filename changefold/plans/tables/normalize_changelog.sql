WITH steps AS (
    SELECT seq, held, lag(held) OVER (PARTITION BY client_id ORDER BY seq) AS earlier
    FROM touches WHERE topic = 'clients' QUALIFY held IS DISTINCT FROM earlier
)
SELECT seq, row_kind, client_id, name, surname, patronymic, sex
FROM (
    SELECT seq, CASE WHEN held IS NULL THEN '-D' ELSE '-U' END AS row_kind, earlier.*
    FROM steps WHERE earlier IS NOT NULL
    UNION ALL
    SELECT seq, CASE WHEN earlier IS NULL THEN '+I' ELSE '+U' END, held.* FROM steps WHERE held IS NOT NULL
)
