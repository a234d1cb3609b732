SELECT * FROM track_reports
JOIN (SELECT icao24, last_contact, min(ident) AS ident FROM spatial_enrich GROUP BY ALL) USING (icao24, last_contact)
