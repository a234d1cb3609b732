WITH arrivals AS (
  SELECT icao24, max(last_contact) OVER (ORDER BY ingest_seq) - last_contact AS lateness FROM state_reports
)
SELECT limit_s, count(icao24) AS late_reports, count(DISTINCT icao24) AS late_aircraft,
       count(icao24) / (SELECT nullif(count(*), 0) FROM state_reports) AS late_share
FROM (SELECT unnest([0, 90, 300, 900, 3600, 86400]) AS limit_s)
LEFT JOIN arrivals ON lateness > limit_s
GROUP BY limit_s
