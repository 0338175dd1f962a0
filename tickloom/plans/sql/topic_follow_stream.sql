SELECT msg_partition, msg_offset, broker_time AT TIME ZONE 'UTC' AS broker_time,
       octet_length(payload) AS payload_bytes, try(decode(payload)) AS payload_text
FROM visa_topic AS shown
WHERE NOT EXISTS (
    FROM visa_topic AS waiting
    WHERE waiting.msg_partition = shown.msg_partition AND waiting.msg_offset >= shown.msg_offset
      AND waiting.broker_time < TIMESTAMPTZ '2024-02-29 00:00:00+00'
)
