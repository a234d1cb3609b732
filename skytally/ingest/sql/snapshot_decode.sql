WITH bodies AS (
  SELECT response_id, json_extract(try_cast(body AS JSON), '$.states[*]') AS vectors
  FROM poll_responses WHERE http_status < 400
), listed AS (
  SELECT response_id, (generate_subscripts(vectors, 1) - 1)::INT AS vector_pos, unnest(vectors) AS v
  FROM bodies WHERE list_bool_and([json_type(one) = 'ARRAY' FOR one IN vectors])
)
SELECT response_id, vector_pos,
       v ->> 0 AS icao24,
       v ->> 1 AS callsign,
       v ->> 2 AS origin_country,
       try_cast(v ->> 3 AS BIGINT) AS time_position,
       try_cast(v ->> 4 AS BIGINT) AS last_contact,
       try_cast(v ->> 5 AS DOUBLE) AS longitude,
       try_cast(v ->> 6 AS DOUBLE) AS latitude,
       try_cast(v ->> 7 AS DOUBLE) AS baro_altitude,
       try_cast(v ->> 8 AS BOOLEAN) AS on_ground,
       try_cast(v ->> 9 AS DOUBLE) AS velocity,
       try_cast(v ->> 10 AS DOUBLE) AS true_track,
       try_cast(v ->> 11 AS DOUBLE) AS vertical_rate,
       try_cast(v ->> 12 AS INT[]) AS sensors,
       try_cast(v ->> 13 AS DOUBLE) AS geo_altitude,
       v ->> 14 AS squawk,
       try_cast(v ->> 15 AS BOOLEAN) AS spi,
       try_cast(v ->> 16 AS INT) AS position_source
FROM listed
