SELECT topic, seq, member AS field_name, after.client_id AS client_id, b.cell AS old_value, a.cell AS new_value
FROM envelopes
JOIN (FROM cells WHERE side = 'before') b USING (topic, seq)
JOIN (FROM cells WHERE side = 'after') a USING (topic, seq, member)
WHERE op = 'u' AND b.cell IS DISTINCT FROM a.cell
