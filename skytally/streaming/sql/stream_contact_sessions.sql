WITH marked AS (
  SELECT *, last_contact - lag(last_contact) OVER (PARTITION BY icao24 ORDER BY last_contact) > 300 AS begins
  FROM state_reports
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY icao24 ORDER BY last_contact) AS number FROM marked
)
SELECT icao24, min(last_contact) AS first_contact, max(last_contact) AS final_contact, count(*) AS reports,
       CASE WHEN max(last_contact) >= (SELECT max(last_contact) - 300 FROM state_reports) THEN 'open'
            WHEN last(on_ground ORDER BY last_contact, ingest_seq) THEN 'landed' ELSE 'lost' END AS ending
FROM numbered GROUP BY icao24, number
