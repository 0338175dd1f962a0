-- uses: closes
SELECT trade_date, if(price_ratio > 1, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY trade_date, side ORDER BY if(price_ratio > 1, -price_ratio, price_ratio), symbol
       )::INT AS place,
       symbol, previous_close, close_px, price_ratio
FROM (
    SELECT *, lag(close_px) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
           close_px / previous_close AS price_ratio
    FROM (SELECT symbol, ts::DATE AS trade_date, last(close_px ORDER BY ts) AS close_px FROM closes GROUP BY ALL)
)
WHERE price_ratio <> 1
QUALIFY place <= 10
