SELECT msg_partition, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (reason IS NULL) AS accepted, count(reason) AS rejected,
       count(DISTINCT (icao24, last_contact)) FILTER (reason IS NULL) AS report_keys,
       accepted - report_keys AS replaced
FROM checked_messages GROUP BY msg_partition
