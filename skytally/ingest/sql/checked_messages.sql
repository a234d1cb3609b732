WITH documents AS (
  SELECT msg_partition, msg_offset, count(*) AS deliveries, octet_length(msg_value) AS value_bytes,
         try_cast(try(decode(msg_value)) AS JSON) AS j
  FROM topic_messages GROUP BY msg_partition, msg_offset, msg_value
), typed AS (
  SELECT *,
         j ->> 'icao24' AS icao24,
         j ->> 'callsign' AS callsign,
         j ->> 'origin_country' AS origin_country,
         try_cast(j ->> 'time_position' AS BIGINT) AS time_position,
         try_cast(j ->> 'last_contact' AS BIGINT) AS last_contact,
         try_cast(j ->> 'longitude' AS DOUBLE) AS longitude,
         try_cast(j ->> 'latitude' AS DOUBLE) AS latitude,
         try_cast(j ->> 'baro_altitude' AS DOUBLE) AS baro_altitude,
         try_cast(j ->> 'on_ground' AS BOOLEAN) AS on_ground,
         try_cast(j ->> 'velocity' AS DOUBLE) AS velocity,
         try_cast(j ->> 'true_track' AS DOUBLE) AS true_track,
         try_cast(j ->> 'vertical_rate' AS DOUBLE) AS vertical_rate,
         try_cast(j ->> 'sensors' AS INT[]) AS sensors,
         try_cast(j ->> 'geo_altitude' AS DOUBLE) AS geo_altitude,
         j ->> 'squawk' AS squawk,
         try_cast(j ->> 'spi' AS BOOLEAN) AS spi,
         try_cast(j ->> 'position_source' AS INT) AS position_source
  FROM documents
), gaps AS (
  SELECT *, [name FOR name IN json_keys(to_json(typed))[6:] IF (to_json(typed) ->> name) IS NULL] AS empty
  FROM typed
), faults AS (
  SELECT *, json_type(j) IS DISTINCT FROM 'OBJECT' AS malformed,
         [name FOR name IN empty IF (j ->> name) IS NOT NULL][1] AS mistyped,
         [name FOR name IN empty IF name IN ('icao24', 'last_contact', 'on_ground', 'spi')][1] AS missing
  FROM gaps
)
SELECT * EXCLUDE (j, empty, malformed, mistyped, missing),
       CASE WHEN malformed THEN 'malformed'
            WHEN mistyped IS NOT NULL THEN 'bad_type'
            WHEN missing IS NOT NULL THEN 'missing_required' END AS reason,
       CASE WHEN NOT malformed THEN coalesce(mistyped, missing) END AS field_name
FROM faults
