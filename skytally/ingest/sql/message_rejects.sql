SELECT msg_partition, msg_offset, reason, field_name, value_bytes FROM checked_messages WHERE reason IS NOT NULL
