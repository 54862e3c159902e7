SELECT seq, topic, portfolio.* FROM moments WHERE run = 'cold' AND held IS NOT NULL AND portfolio IS NOT NULL
