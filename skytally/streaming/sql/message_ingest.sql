SELECT * EXCLUDE (msg_partition, msg_offset) FROM message_decode
QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY msg_offset DESC, msg_partition DESC) = 1
