WITH marked AS (
  SELECT icao24, last_contact, squawk,
         squawk != lag(squawk) OVER sent OR last_contact - lag(last_contact) OVER sent > 900 AS begins
  FROM state_upsert WHERE squawk IS NOT NULL WINDOW sent AS (PARTITION BY icao24 ORDER BY last_contact)
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY icao24 ORDER BY last_contact) AS episode FROM marked
)
SELECT icao24, min(last_contact) AS first_contact, max(last_contact) AS final_contact, squawk,
       count(DISTINCT last_contact) AS reports, string_agg(DISTINCT ident, ',' ORDER BY ident) AS idents
FROM numbered JOIN spatial_enrich USING (icao24, last_contact, squawk)
WHERE squawk IN ('7500', '7600', '7700') GROUP BY icao24, episode, squawk
