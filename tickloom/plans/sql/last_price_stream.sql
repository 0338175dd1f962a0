-- uses: complete_ticks
SELECT symbol, max(trade_time) AS trade_time, last(last_px ORDER BY trade_time, msg_offset, last_px) AS last_px,
       max(last_px) AS day_high, min(last_px) AS day_low, sum(volume) AS day_volume, count(*) AS day_ticks
FROM (FROM complete_ticks QUALIFY trade_time::DATE = max(trade_time::DATE) OVER (PARTITION BY symbol))
GROUP BY symbol
