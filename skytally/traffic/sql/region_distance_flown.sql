SELECT ident, make_timestamp(time_position * 1000000)::DATE AS traffic_day, count(*) AS legs,
       count(DISTINCT icao24) AS aircraft, sum(gap_s) / 3600 AS flight_hours, sum(leg_km) AS distance_km
FROM (SELECT *, lag(on_ground) OVER (PARTITION BY icao24 ORDER BY time_position) AS was_on_ground FROM labelled_points)
WHERE NOT on_ground AND NOT was_on_ground AND gap_s <= 900 AND speed_ms <= 400
GROUP BY ALL
