-- with state_upsert = every_arrival
WITH windowed AS (
  SELECT *, time_position // 60 - unnest(range(5)) AS first_minute FROM spatial_enrich
  WHERE NOT on_ground AND time_position IS NOT NULL AND ident != 'Outside National Airspace'
)
SELECT ident, make_timestamp(first_minute * 60 * 1000000) AS window_start, count(DISTINCT icao24) AS aircraft,
       max(time_position) AS newest_fix
FROM windowed GROUP BY ALL
