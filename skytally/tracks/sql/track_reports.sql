WITH newest AS (
  SELECT * FROM state_upsert WHERE time_position IS NOT NULL AND longitude + latitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY last_contact DESC) = 1
)
SELECT *, time_position - lag(time_position) OVER track AS gap_s,
       2 * 6371 * asin(sqrt(sin(radians(latitude - lag(latitude) OVER track) / 2) ^ 2
         + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
           * sin(radians(longitude - lag(longitude) OVER track) / 2) ^ 2)) AS leg_km,
       1000 * leg_km / gap_s AS speed_ms
FROM newest WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
