WITH spelled AS (
    SELECT topic, seq, side,
           CASE topic
               WHEN 'clients' THEN json_object('clientId', client_id, 'name', name, 'surname', surname,
                                               'patronymic', patronymic, 'sex', sex)
               WHEN 'companies' THEN json_object('clientId', client_id, 'companyId', company_id,
                                                 'companyName', company_name)
               ELSE json_object('clientId', client_id, 'amount', amount, 'tmMs', tm_ms) END AS body
    FROM (SELECT topic, seq, side, image.* FROM images)
)
SELECT topic, seq, '{"clientId":' || image.client_id || '}' AS msg_key,
       json_object('before', b.body, 'after', a.body, 'op', op)::VARCHAR AS msg_text
FROM changes
LEFT JOIN (FROM spelled WHERE side = 'before') b USING (topic, seq)
LEFT JOIN (FROM spelled WHERE side = 'after') a USING (topic, seq)
