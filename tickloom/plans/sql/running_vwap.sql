-- uses: real_trades
SELECT symbol, ts, volume, turnover / volume AS vwap, sum(volume) OVER so_far AS day_volume,
       sum(turnover) OVER so_far / day_volume AS day_vwap
FROM (
    SELECT symbol, date_trunc('minute', trade_time) AS ts, sum(volume) AS volume, sum(last_px * volume) AS turnover
    FROM real_trades
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY symbol, ts::DATE ORDER BY ts)
