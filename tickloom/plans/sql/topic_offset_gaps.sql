SELECT topic, msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER offsets - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing, broker_time AT TIME ZONE 'UTC' AS time_before,
       lead(broker_time AT TIME ZONE 'UTC') OVER offsets AS time_after
FROM (
    SELECT 'tick_topic' AS topic, msg_partition, msg_offset, broker_time FROM tick_topic
    UNION
    SELECT 'visa_topic', msg_partition, msg_offset, broker_time FROM visa_topic
)
WINDOW offsets AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
