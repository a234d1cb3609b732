SELECT icao24, first_time AS time_position, lag(ident) OVER kept AS ident_prev, ident AS ident_new,
       first_time - lag(last_time) OVER kept AS unconfirmed_s
FROM region_visits WHERE points >= 3
WINDOW kept AS (PARTITION BY icao24 ORDER BY first_time)
QUALIFY ident_prev != ident_new
