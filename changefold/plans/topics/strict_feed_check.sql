WITH checks AS (
    SELECT job, topic, seq, op,
           CASE job WHEN 'table' THEN op NOT IN ('c', 'u', 'd')
                    WHEN 'state' THEN before IS NULL AND after IS NULL
                    ELSE NOT (op IN ('c', 'r') AND after IS NOT NULL OR op = 'd' AND before IS NOT NULL
                              OR op = 'u' AND before IS NOT NULL AND after IS NOT NULL) END AS stops
    FROM (SELECT DISTINCT topic, unnest(['table', 'state', 'declared']) AS job FROM image_fields)
    LEFT JOIN envelopes USING (topic)
)
SELECT job, topic, count(seq) AS envelopes, count(seq) FILTER (stops) AS fatal,
       min(seq) FILTER (stops) AS first_seq, arg_min(op, seq) FILTER (stops) AS first_op
FROM checks GROUP BY job, topic
