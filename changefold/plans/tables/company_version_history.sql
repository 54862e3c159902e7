WITH steps AS (
    SELECT client_id, seq, held FROM touches WHERE topic = 'companies'
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY client_id ORDER BY seq)
)
SELECT client_id, row_number() OVER (PARTITION BY client_id ORDER BY seq) AS version_no,
       held.company_id AS company_id, held.company_name AS company_name,
       seq AS valid_from_seq, valid_to_seq, valid_to_seq IS NULL AS is_current
FROM (SELECT *, lead(seq) OVER (PARTITION BY client_id ORDER BY seq) AS valid_to_seq FROM steps)
WHERE held IS NOT NULL
