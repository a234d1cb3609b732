-- with state_upsert = feed_reports
WITH polls AS (
  SELECT response_id, floor(epoch(polled_at))::BIGINT AS moment
  FROM poll_responses WHERE response_id IN (SELECT response_id FROM snapshot_decode)
), steps AS (
  SELECT ident, moment, lag(ident) OVER track AS ident_prev, lag(moment) OVER track AS earlier
  FROM spatial_enrich JOIN state_upsert r USING (icao24, last_contact) JOIN polls USING (response_id)
  WINDOW track AS (PARTITION BY icao24 ORDER BY r.time_position NULLS FIRST, last_contact, ident)
), ends AS (
  SELECT unnest([ident, ident_prev]) AS label, unnest([true, false]) AS enters
  FROM steps
  WHERE ident != ident_prev AND NOT EXISTS (SELECT 1 FROM feed_outages WHERE earlier <= gap_start AND moment >= gap_end)
), totals AS (
  SELECT label AS ident, count(*) FILTER (enters) AS total_entrances, count(*) FILTER (NOT enters) AS total_exits
  FROM ends GROUP BY label
), lost AS (SELECT coalesce(sum(gap_s), 0) / 3600 AS outage_hours FROM feed_outages),
span AS (SELECT (max(moment) - min(moment) + 60) / 3600 AS span_hours FROM polls)
SELECT totals.*, outage_hours, span_hours - outage_hours AS delivered_hours,
       total_entrances / delivered_hours AS entrances_per_hour, total_exits / delivered_hours AS exits_per_hour,
       (total_entrances + total_exits) / delivered_hours AS events_per_hour
FROM totals, lost, span
