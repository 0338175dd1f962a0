-- uses: checked_ticks
SELECT message ->> '$.symbol' AS symbol,
       try_cast(message ->> '$.last_px' AS DOUBLE) AS last_px,
       try_cast(message ->> '$.timestamp' AS BIGINT) AS trade_ms,
       try(epoch_ms(trade_ms // 1000 * 1000)) AS trade_time,
       try_cast(message ->> '$.volume' AS DOUBLE) AS volume,
       coalesce(message ->> '$.condition', '') AS conditions,
       coalesce(message ->> '$.message_type', '') AS message_type,
       broker_time, msg_offset
FROM checked_ticks
WHERE reason IS NULL
