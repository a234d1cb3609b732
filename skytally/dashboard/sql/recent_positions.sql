SELECT selected_ident, icao24, last_contact, ident, anchor_time, time_position, callsign, longitude, latitude
FROM related_regions JOIN region_anchors USING (selected_ident) JOIN spatial_enrich ON ident = related_ident
WHERE NOT on_ground AND time_position BETWEEN anchor_time - 300 AND anchor_time
