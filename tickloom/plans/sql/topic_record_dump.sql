SELECT msg_partition, msg_offset, broker_time AT TIME ZONE 'UTC' AS broker_time,
       octet_length(payload) AS payload_bytes, try(decode(payload)) AS payload_text
FROM visa_topic
