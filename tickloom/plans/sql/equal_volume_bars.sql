-- uses: real_trades
SELECT symbol, trade_date, bar_no, min(trade_time) AS first_trade, max(trade_time) AS last_trade,
       count(*) AS tick_count, sum(volume) AS volume,
       first(last_px ORDER BY trade_time, msg_offset, last_px) AS open_px,
       max(last_px) AS high_px, min(last_px) AS low_px,
       last(last_px ORDER BY trade_time, msg_offset, last_px) AS close_px
FROM (
    SELECT *, (50 * (sum(units) OVER so_far - units) // sum(units) OVER whole_day)::INT AS bar_no
    FROM (SELECT *, trade_time::DATE AS trade_date, round(volume * 1000000)::HUGEINT AS units FROM real_trades)
    WHERE units > 0
    WINDOW whole_day AS (PARTITION BY symbol, trade_date),
           so_far AS (whole_day ORDER BY trade_time, msg_offset, last_px, volume ROWS UNBOUNDED PRECEDING)
)
GROUP BY ALL
