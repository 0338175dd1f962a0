SELECT topic, msg_partition, date_trunc('hour', broker_time AT TIME ZONE 'UTC') AS hour_start,
       count(*) FILTER (delivery = 1) AS records, count(*) FILTER (delivery > 1) AS redeliveries,
       coalesce(sum(octet_length(payload)) FILTER (delivery = 1), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, msg_partition, msg_offset) AS delivery
    FROM (SELECT 'tick_topic' AS topic, * FROM tick_topic UNION ALL SELECT 'visa_topic', * FROM visa_topic)
)
GROUP BY ALL
