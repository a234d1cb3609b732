SELECT * FROM region_transitions
