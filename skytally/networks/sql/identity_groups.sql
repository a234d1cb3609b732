WITH RECURSIVE used AS (
  SELECT DISTINCT icao24,
         nullif(translate(trim(callsign, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name
  FROM state_upsert
), reached AS (
  SELECT icao24, icao24 AS origin FROM used
  UNION
  SELECT b.icao24, origin FROM reached JOIN used a USING (icao24) JOIN used b USING (name)
), members AS (
  SELECT icao24, min(origin) AS group_id, count(DISTINCT name) AS callsigns
  FROM reached JOIN used USING (icao24) GROUP BY icao24
)
SELECT icao24, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, callsigns FROM members
