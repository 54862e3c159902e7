SELECT seq, topic, portfolio.* FROM moments WHERE run = 'state' AND portfolio IS NOT NULL
