SELECT callsign, icao24, time_position, last_contact, longitude, latitude, ident
FROM spatial_enrich WHERE NOT on_ground
QUALIFY row_number() OVER (
  PARTITION BY callsign ORDER BY time_position DESC NULLS LAST, last_contact DESC, icao24, ident
) = 1
