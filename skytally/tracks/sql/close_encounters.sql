WITH airborne AS (SELECT * FROM track_reports WHERE NOT on_ground AND baro_altitude IS NOT NULL)
SELECT a.icao24 AS icao24_a, a.time_position AS time_a, b.icao24 AS icao24_b, b.time_position AS time_b,
       2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
         + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS distance_km,
       abs(a.baro_altitude - b.baro_altitude) AS vertical_m
FROM airborne a JOIN airborne b ON b.time_position BETWEEN a.time_position - 10 AND a.time_position + 10
WHERE least(a.icao24, b.icao24) != b.icao24 AND vertical_m < 300 AND distance_km < 9.26
