-- uses: real_trades
WITH thresholds AS (
    SELECT symbol, trade_time::DATE AS trade_date, list_sort(list(volume))[(99 * count(*) + 99) // 100] AS threshold
    FROM real_trades
    GROUP BY symbol, trade_date
), spans AS (
    SELECT *, trade_time::DATE AS trade_date,
           sum(last_px * volume) OVER earlier / sum(volume) OVER earlier AS vwap_before,
           sum(last_px * volume) OVER later / sum(volume) OVER later AS vwap_after
    FROM real_trades
    WINDOW earlier AS (PARTITION BY symbol ORDER BY epoch(trade_time) RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY symbol ORDER BY epoch(trade_time) RANGE BETWEEN 1 FOLLOWING AND 60 FOLLOWING)
)
SELECT symbol, trade_time, count(*) AS blocks, sum(volume) AS block_volume,
       max(vwap_before) AS vwap_before, max(vwap_after) AS vwap_after
FROM spans JOIN thresholds USING (symbol, trade_date)
WHERE volume > threshold
GROUP BY ALL
