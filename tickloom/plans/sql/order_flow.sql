-- uses: real_trades
WITH moves AS (
    SELECT *, nullif(sign(last_px - lag(last_px) OVER trades), 0) AS step
    FROM real_trades
    WINDOW trades AS (PARTITION BY symbol ORDER BY trade_time, msg_offset, last_px)
), sides AS (
    SELECT *, last_value(step IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_time, msg_offset, last_px) AS side
    FROM moves
)
SELECT symbol, date_trunc('hour', trade_time) AS hour_start,
       count(*) FILTER (side > 0) AS buys, count(*) FILTER (side < 0) AS sells,
       sum(if(side > 0, volume, 0)) AS buy_volume, sum(if(side < 0, volume, 0)) AS sell_volume,
       sum(if(side IS NULL, volume, 0)) AS unsided_volume
FROM sides
GROUP BY ALL
