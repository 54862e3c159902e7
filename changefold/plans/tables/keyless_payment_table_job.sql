SELECT client_id, amount, tm_ms FROM standing_payments
