SELECT icao24, last_contact, callsign, time_position, longitude, latitude, on_ground, ident,
       last_contact >= max(last_contact) OVER () - 300 AS is_live
FROM spatial_enrich QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY last_contact DESC, ident) = 1
