SELECT m.*, CASE WHEN s.icao24 IS NULL THEN 'inserted' WHEN s IS NOT DISTINCT FROM m THEN 'replayed'
                 ELSE 'updated' END AS outcome
FROM message_ingest m LEFT JOIN stored_states s ON s.icao24 = m.icao24 AND s.last_contact = m.last_contact
UNION ALL
SELECT *, 'untouched' FROM stored_states ANTI JOIN message_ingest USING (icao24, last_contact)
