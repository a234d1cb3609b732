SELECT ident_prev, ident_new,
       floor(2 * round(crossing_lon, 9))::INT AS cell_x, floor(2 * round(crossing_lat, 9))::INT AS cell_y,
       avg(crossing_lon) AS gate_lon, avg(crossing_lat) AS gate_lat, count(*) AS crossings,
       count(DISTINCT icao24) AS aircraft,
       count(*) / sum(count(*)) OVER (PARTITION BY ident_prev, ident_new) AS pair_share
FROM crossing_points GROUP BY ident_prev, ident_new, cell_x, cell_y
