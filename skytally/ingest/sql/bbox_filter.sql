SELECT ingest_seq, icao24, last_contact, time_position, longitude, latitude
FROM state_reports
WHERE latitude BETWEEN 24.5 AND 49 AND longitude BETWEEN -125 AND -66.9
