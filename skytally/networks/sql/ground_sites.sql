SELECT site[1] AS cell_x, site[2] AS cell_y, count(DISTINCT (x, y)) AS cells, count(*) AS reports,
       count(DISTINCT icao24) AS aircraft, avg(longitude) AS centre_lon, avg(latitude) AS centre_lat
FROM surface_reports GROUP BY site HAVING count(*) >= 5
