WITH transits AS (
  SELECT ident, first_time, sum(leg_km) FILTER (time_position > first_time) AS flown,
         arg_min(longitude, time_position) AS x1, arg_min(latitude, time_position) AS y1,
         arg_max(longitude, time_position) AS x2, arg_max(latitude, time_position) AS y2
  FROM region_visits JOIN labelled_points USING (icao24, ident)
  WHERE time_position BETWEEN first_time AND last_time AND ident != 'Outside National Airspace'
    AND points > 1 AND came_from IS NOT NULL AND went_to IS NOT NULL
  GROUP BY icao24, ident, first_time
  HAVING NOT bool_or(on_ground OR time_position > first_time AND speed_ms > 400)
)
SELECT ident, make_timestamp(first_time * 1000000)::DATE AS traffic_day, count(*) AS transits, sum(flown) AS flown_km,
       sum(2 * 6371 * asin(sqrt(sin(radians(y2 - y1) / 2) ^ 2
         + cos(radians(y1)) * cos(radians(y2)) * sin(radians(x2 - x1) / 2) ^ 2))) AS direct_km,
       flown_km / nullif(direct_km, 0) AS detour_ratio
FROM transits GROUP BY ident, traffic_day
