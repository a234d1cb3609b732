WITH arrived AS (
  SELECT make_timestamp(last_contact * 1000000)::DATE AS contact_day, count(*) AS rows_in FROM state_reports GROUP BY 1
), kept AS (
  SELECT make_timestamp(last_contact * 1000000)::DATE AS contact_day, count(*) AS rows_kept,
         count(DISTINCT icao24) AS aircraft, min(last_contact) AS first_contact, max(last_contact) AS final_contact,
         max(ingest_seq) AS max_ingest_seq
  FROM state_upsert GROUP BY 1
)
SELECT * FROM arrived JOIN kept USING (contact_day)
