WITH compared AS (
  SELECT *, 'kept' AS outcome FROM (FROM transitions_before_merge INTERSECT FROM transitions_after_merge)
  UNION ALL SELECT *, 'removed' FROM (FROM transitions_before_merge EXCEPT FROM transitions_after_merge)
  UNION ALL SELECT *, 'added' FROM (FROM transitions_after_merge EXCEPT FROM transitions_before_merge)
)
SELECT icao24, last_contact, ident_new, outcome, ident_prev, time_position, callsign FROM compared
