WITH polls AS (
  SELECT floor(epoch(polled_at))::BIGINT AS moment,
         response_id IN (SELECT response_id FROM snapshot_decode) AS productive
  FROM poll_responses
), steps AS (
  SELECT lag(moment) OVER (ORDER BY moment) AS gap_start, moment AS gap_end FROM polls WHERE productive
)
SELECT gap_start, gap_end, gap_end - gap_start AS gap_s,
       (SELECT count(*) FROM polls WHERE moment > gap_start AND moment < gap_end) AS failed_responses
FROM steps WHERE gap_end - gap_start > 135
