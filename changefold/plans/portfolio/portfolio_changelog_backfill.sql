SELECT * EXCLUDE (run) FROM portfolio_changes WHERE run = 'cold'
