-- uses: applications, real_trades
SELECT company, window_end, records, average_lower_bound, coalesce(trades, 0) AS trades, vwap
FROM (
    SELECT company, time_bucket(INTERVAL 15 MINUTE, arrived_at) + INTERVAL 15 MINUTE AS window_end,
           count(*) AS records, avg(wage_range_from) AS average_lower_bound
    FROM applications WHERE company IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT symbol AS company, time_bucket(INTERVAL 15 MINUTE, trade_time) + INTERVAL 15 MINUTE AS window_end,
           count(*) AS trades, sum(last_px * volume) / sum(volume) AS vwap
    FROM real_trades GROUP BY ALL
) USING (company, window_end)
