-- uses: all_ticks
SELECT replace(symbol, ':', '') AS symbol_key, strftime(trade_time, '%Y%m%d') AS trade_date, count(*) AS row_count,
       count(DISTINCT symbol) AS symbols, count(last_px) AS priced_rows, count(conditions) AS condition_rows,
       sum(volume) AS volume, min(trade_time) AS first_trade, max(trade_time) AS last_trade
FROM all_ticks
GROUP BY ALL
