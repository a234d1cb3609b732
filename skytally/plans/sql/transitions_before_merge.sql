-- with state_upsert = stored_states
SELECT * EXCLUDE (datetime) FROM region_transitions
