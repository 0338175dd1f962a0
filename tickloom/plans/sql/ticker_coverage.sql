-- uses: tick_bars, run_date_bars, served
SELECT symbol_key, count(*) FILTER (stage = 'traded') AS traded_minutes,
       count(*) FILTER (stage = 'waiting') AS waiting_minutes, count(*) FILTER (stage = 'served') AS served_minutes
FROM (SELECT DISTINCT symbol_key FROM tickers)
LEFT JOIN (
    SELECT 'traded' AS stage, symbol, ts FROM tick_bars
    UNION SELECT 'waiting', symbol, ts FROM run_date_bars
    UNION SELECT 'served', symbol, ts FROM served
) ON replace(symbol, ':', '') = symbol_key AND ts::DATE = DATE '2024-02-28'
GROUP BY symbol_key
