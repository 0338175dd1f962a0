-- uses: real_trades
SELECT *, sum(volume) OVER (whole_day ORDER BY last_px) / sum(volume) OVER whole_day AS cumulative_share
FROM (
    SELECT symbol, trade_time::DATE AS trade_date, last_px, count(*) AS trades, sum(volume) AS volume
    FROM real_trades
    GROUP BY ALL
)
WINDOW whole_day AS (PARTITION BY symbol, trade_date)
