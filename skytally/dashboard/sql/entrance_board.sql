SELECT selected_ident, rank() OVER (PARTITION BY selected_ident ORDER BY datetime DESC) AS board_rank, callsign,
       strftime(datetime, '%H:%M:%S') AS entrance_time, other_ident AS incoming_airspace
FROM region_transition_log JOIN region_anchors USING (selected_ident)
WHERE direction = 'entrance' AND epoch(datetime) >= anchor_time - 300
