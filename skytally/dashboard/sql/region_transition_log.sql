WITH sides AS (
  SELECT unnest([ident_new, ident_prev]) AS selected_ident, unnest(['entrance', 'exit']) AS direction,
         icao24, last_contact, unnest([ident_prev, ident_new]) AS other_ident, callsign, datetime
  FROM region_transitions WHERE 'Outside National Airspace' NOT IN (ident_prev, ident_new)
)
SELECT *, rank() OVER (PARTITION BY selected_ident ORDER BY datetime NULLS FIRST) AS log_rank FROM sides
