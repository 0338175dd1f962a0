-- uses: all_ticks
WITH prices AS (
    SELECT symbol, trade_time, last(last_px ORDER BY msg_offset, last_px) AS price
    FROM all_ticks WHERE last_px > 0 GROUP BY ALL
), seconds AS (
    SELECT *, unnest(range(hour_start, hour_start + INTERVAL 1 HOUR, INTERVAL 1 SECOND)) AS instant
    FROM (SELECT DISTINCT symbol, date_trunc('hour', trade_time) AS hour_start FROM prices)
)
SELECT seconds.symbol, hour_start, count(*)::INT AS priced_seconds, avg(price) AS twap
FROM seconds
ASOF JOIN prices ON seconds.symbol = prices.symbol AND instant >= trade_time
GROUP BY ALL
