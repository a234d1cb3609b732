WITH matches AS (
  SELECT icao24, last_contact, region_name, ident
  FROM feature_contacts JOIN region_catalog USING (feature_pos) WHERE inside
)
SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude,
       on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source,
       region_name, coalesce(ident, 'Outside National Airspace') AS ident
FROM state_upsert LEFT JOIN matches USING (icao24, last_contact)
