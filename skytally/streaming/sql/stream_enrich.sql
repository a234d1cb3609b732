-- with state_upsert = message_places
WITH matches AS (
  SELECT icao24::INT AS msg_partition, last_contact AS msg_offset, ident, region_name
  FROM feature_contacts JOIN region_catalog USING (feature_pos) WHERE inside
)
SELECT msg_partition, msg_offset, coalesce(ident, 'Outside National Airspace') AS ident, region_name,
       icao24, last_contact, time_position, longitude, latitude
FROM message_decode LEFT JOIN matches USING (msg_partition, msg_offset)
