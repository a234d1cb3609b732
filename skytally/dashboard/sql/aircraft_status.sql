WITH newest AS (
  SELECT * FROM recent_positions JOIN active_regions USING (selected_ident, ident)
  QUALIFY row_number() OVER (
    PARTITION BY selected_ident, icao24 ORDER BY time_position DESC, last_contact DESC, ident
  ) = 1
)
SELECT selected_ident, icao24, n.callsign, ident, n.time_position, n.longitude, n.latitude,
       CASE WHEN EXISTS (FROM entrance_board b WHERE b.selected_ident = n.selected_ident
                         AND b.callsign IS NOT DISTINCT FROM n.callsign) THEN 'Entered'
            WHEN EXISTS (FROM exit_board b WHERE b.selected_ident = n.selected_ident
                         AND b.callsign IS NOT DISTINCT FROM n.callsign) THEN 'Exited'
            ELSE 'Neither' END AS status,
       round(0.1 * cos(radians(90 - true_track)), 9) AS dx, round(0.1 * sin(radians(90 - true_track)), 9) AS dy
FROM newest n JOIN state_upsert USING (icao24, last_contact)
