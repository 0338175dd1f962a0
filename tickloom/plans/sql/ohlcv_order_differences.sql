-- uses: complete_ticks
SELECT symbol, date_trunc('minute', trade_time) AS ts, count(*) AS tick_count,
       first(last_px ORDER BY trade_time, msg_offset, last_px) AS trade_open,
       last(last_px ORDER BY trade_time, msg_offset, last_px) AS trade_close,
       first(last_px ORDER BY sys_time, msg_offset, last_px) AS arrival_open,
       last(last_px ORDER BY sys_time, msg_offset, last_px) AS arrival_close
FROM complete_ticks
GROUP BY ALL
HAVING trade_open <> arrival_open OR trade_close <> arrival_close
