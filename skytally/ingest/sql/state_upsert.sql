SELECT * FROM state_reports
QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY ingest_seq DESC) = 1
