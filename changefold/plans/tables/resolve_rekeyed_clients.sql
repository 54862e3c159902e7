WITH RECURSIVE rekeys AS (
    SELECT seq, before.client_id AS old_client_id, after.client_id AS new_client_id
    FROM changes WHERE topic = 'clients' AND rekey
),
links AS (
    SELECT *, (SELECT min(n.seq) FROM rekeys n WHERE n.old_client_id = r.new_client_id AND n.seq > r.seq) AS successor
    FROM rekeys r
),
walk AS (
    SELECT seq, old_client_id, new_client_id, new_client_id AS final_client_id, 1::BIGINT AS hops, successor FROM links
    UNION ALL
    SELECT w.seq, w.old_client_id, w.new_client_id, l.new_client_id, w.hops + 1, l.successor
    FROM walk w JOIN links l ON l.seq = w.successor
)
SELECT * EXCLUDE (successor) FROM walk WHERE successor IS NULL
