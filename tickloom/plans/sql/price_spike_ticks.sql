-- uses: all_ticks
WITH hourly AS (SELECT *, date_trunc('hour', trade_time) AS hour_start FROM all_ticks)
SELECT symbol, trade_time, msg_offset, last_px, median_px,
       CASE WHEN last_px <= 0 THEN 'not_positive'
            WHEN last_px > 1.25 * median_px THEN 'high'
            WHEN last_px < 0.75 * median_px THEN 'low' END AS reason
FROM hourly
LEFT JOIN (
    SELECT symbol, hour_start, list_sort(list(last_px))[(count(*) + 1) // 2] AS median_px
    FROM hourly WHERE last_px > 0 GROUP BY symbol, hour_start
) USING (symbol, hour_start)
WHERE reason IS NOT NULL
