SELECT seq, step_no, row_kind, weight, client_id, amount, tm_ms FROM signed_rows WHERE topic = 'payments'
