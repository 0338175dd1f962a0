-- uses: real_trades
SELECT *, turnover / max(turnover) OVER (PARTITION BY trade_date) AS market_share
FROM (
    SELECT trade_date, ['symbol', 'venue', NULL, 'market'][grouping(venue, symbol) + 1] AS scope, venue, symbol,
           count(*) AS trades, count(DISTINCT symbol) AS symbols, sum(last_px * volume) AS turnover
    FROM (SELECT *, trade_time::DATE AS trade_date, regexp_extract(symbol, '^([^:]*):', 1) AS venue FROM real_trades)
    GROUP BY trade_date, ROLLUP (venue, symbol)
)
