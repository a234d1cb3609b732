SELECT icao24, last_contact, string_agg(DISTINCT a.ident, ',' ORDER BY a.ident) AS old_idents,
       string_agg(DISTINCT b.ident, ',' ORDER BY b.ident) AS new_idents
FROM spatial_enrich a JOIN relabelled_positions b USING (icao24, last_contact)
GROUP BY ALL HAVING old_idents != new_idents
