SELECT icao24, last_contact, longitude, latitude,
       (count(*) FILTER (inside))::INT AS inside_count, (count(*) FILTER (NOT inside))::INT AS border_count,
       string_agg(ident, ',' ORDER BY ident) AS idents
FROM feature_contacts JOIN region_catalog USING (feature_pos) JOIN state_upsert USING (icao24, last_contact)
GROUP BY ALL HAVING inside_count > 1 OR border_count > 0
