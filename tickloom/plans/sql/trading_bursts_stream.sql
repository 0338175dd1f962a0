-- uses: complete_ticks
WITH pauses AS (
    SELECT *, trade_time - lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) AS pause FROM complete_ticks
), numbered AS (
    SELECT *, sum(if(pause > INTERVAL 30 SECOND, 1, 0)) OVER (PARTITION BY symbol ORDER BY trade_time) AS burst
    FROM pauses
)
SELECT symbol, min(trade_time) AS first_trade, max(trade_time) AS last_trade, count(*) AS tick_count,
       sum(volume) AS volume, max(last_px) AS high_px, min(last_px) AS low_px
FROM numbered
GROUP BY symbol, burst
