-- uses: complete_ticks
SELECT date_trunc('minute', trade_time) AS ts, symbol, sum(volume) AS volume,
       first(last_px ORDER BY trade_time, msg_offset, last_px) AS open_px,
       max(last_px) AS high_px, min(last_px) AS low_px,
       last(last_px ORDER BY trade_time, msg_offset, last_px) AS close_px
FROM complete_ticks
GROUP BY ALL
