SELECT topic, seq, op, coalesce(side, 'none') AS side, image.* FROM envelopes LEFT JOIN images USING (topic, seq)
