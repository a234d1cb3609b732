-- with state_upsert = message_merge
SELECT * EXCLUDE (datetime) FROM region_transitions
