SELECT icao24, last_contact, ident AS ident_new,
       lag(ident) OVER (PARTITION BY icao24 ORDER BY time_position NULLS FIRST, last_contact, ident) AS ident_prev,
       callsign, time_position, make_timestamp(time_position * 1000000) AS datetime
FROM spatial_enrich QUALIFY ident_prev != ident_new
