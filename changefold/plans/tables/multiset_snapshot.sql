SELECT client_id, amount, tm_ms, copies FROM ledger
