-- uses: complete_ticks, tick_bars
SELECT tick_bars.*, late_ticks, old_volume, old_close_px
FROM tick_bars
JOIN (
    SELECT symbol, ts, count(*) FILTER (late) AS late_ticks, sum(volume) FILTER (NOT late) AS old_volume,
           last(last_px ORDER BY trade_time, msg_offset, last_px) FILTER (NOT late) AS old_close_px
    FROM (
        SELECT *, date_trunc('minute', trade_time) AS ts, sys_time >= ts + INTERVAL 120 SECOND AS late
        FROM complete_ticks
    )
    GROUP BY ALL
) USING (symbol, ts)
WHERE late_ticks > 0
