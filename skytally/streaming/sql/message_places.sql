-- The accepted messages under keys of their own, so that each is located apart from the others.
SELECT msg_partition::VARCHAR AS icao24, msg_offset AS last_contact, longitude, latitude FROM message_decode
