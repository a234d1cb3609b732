WITH delivered AS (
  SELECT *, CASE WHEN reason IS NULL THEN floor(epoch(msg_time)) - last_contact END AS delay
  FROM topic_messages JOIN checked_messages USING (msg_partition, msg_offset)
)
SELECT msg_partition, time_bucket(INTERVAL 15 MINUTE, msg_time) AS window_start, count(*) AS deliveries,
       count(reason) AS rejected, coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes,
       avg(delay) AS mean_delay_s, max(delay) AS max_delay_s
FROM delivered GROUP BY ALL
