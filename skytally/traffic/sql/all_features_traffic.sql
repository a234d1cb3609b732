WITH ordered AS (
  SELECT icao24, last_contact, count(*) OVER (PARTITION BY icao24) AS track_length,
         row_number() OVER (PARTITION BY icao24 ORDER BY time_position NULLS FIRST, last_contact) AS n
  FROM state_upsert
), contained AS (
  SELECT feature_pos, icao24,
         n > 1 AND lag(n) OVER stay IS DISTINCT FROM n - 1 AS enters,
         n < track_length AND lead(n) OVER stay IS DISTINCT FROM n + 1 AS leaves
  FROM feature_contacts JOIN ordered USING (icao24, last_contact) WHERE inside
  WINDOW stay AS (PARTITION BY feature_pos, icao24 ORDER BY n)
)
SELECT objectid, ident, count(icao24) AS reports, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (enters) AS entrances, count(*) FILTER (leaves) AS exits
FROM edition_in_use LEFT JOIN contained USING (feature_pos) GROUP BY ALL
