-- uses: real_trades
SELECT symbol, date_trunc('minute', trade_time) + to_minutes(ahead) AS window_end, count(*) AS trades,
       sum(volume) AS volume, sum(last_px * volume) / sum(volume) AS vwap
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM real_trades)
GROUP BY ALL
