SELECT user_id, event_type, event_id, value, props FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type ORDER BY event_id DESC, value DESC NULLS LAST, props DESC NULLS LAST) = 1
