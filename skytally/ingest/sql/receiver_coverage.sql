WITH heard AS (
  SELECT *, unnest(list_distinct(sensors)) AS receiver_id, longitude + latitude IS NOT NULL AS located
  FROM state_upsert
)
SELECT receiver_id, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (list_unique(sensors) = 1) AS sole_reports, max(last_contact) AS final_contact,
       min(longitude) FILTER (located) AS min_lon, max(longitude) FILTER (located) AS max_lon,
       min(latitude) FILTER (located) AS min_lat, max(latitude) FILTER (located) AS max_lat
FROM heard GROUP BY receiver_id
