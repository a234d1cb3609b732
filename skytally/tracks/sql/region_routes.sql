WITH entries AS (
  SELECT icao24, start_time, time_position, ident
  FROM flight_points JOIN labelled_points USING (icao24, time_position)
  WHERE ident != 'Outside National Airspace'
  QUALIFY ident IS DISTINCT FROM lag(ident) OVER (PARTITION BY icao24, start_time ORDER BY time_position)
), flown AS (
  SELECT icao24, start_time, string_agg(ident, '>' ORDER BY time_position) AS route FROM entries GROUP BY ALL
)
SELECT route, count(*) AS flights, count(DISTINCT icao24) AS aircraft,
       median((end_time - start_time)::DOUBLE) AS median_duration_s, rank() OVER (ORDER BY count(*) DESC) AS route_rank
FROM flown JOIN flight_segments USING (icao24, start_time) GROUP BY route
