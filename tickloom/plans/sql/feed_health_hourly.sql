-- uses: frames
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS frames,
       count(*) FILTER (frame IS NULL) AS unparsable,
       count(*) FILTER ((frame ->> '$.type') = 'ping') AS pings,
       count(*) FILTER ((frame ->> '$.type') = 'error') AS errors,
       coalesce(sum(json_array_length(frame, '$.data')), 0)::BIGINT AS trades,
       max(nullif(silence, 0)) // 1000 AS longest_silence_ms
FROM (SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (ORDER BY received_at) AS silence FROM frames)
GROUP BY ALL
