-- with state_upsert = message_merge
SELECT selected_ident, direction AS board,
       row_number() OVER (
         PARTITION BY selected_ident, direction ORDER BY datetime DESC, last_contact DESC, icao24, other_ident
       ) AS board_pos,
       icao24, callsign, epoch(datetime)::BIGINT AS time_position, strftime(datetime, '%H:%M:%S') AS board_time,
       other_ident
FROM region_transition_log JOIN region_anchors USING (selected_ident)
WHERE epoch(datetime) >= anchor_time - 300
