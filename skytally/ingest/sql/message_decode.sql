SELECT * EXCLUDE (deliveries, value_bytes, reason, field_name) FROM checked_messages WHERE reason IS NULL
