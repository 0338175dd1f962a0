-- uses: distinct_served, tick_bars
SELECT symbol, ts::DATE AS trade_date,
       count(*) FILTER (bar.volume IS NULL) AS unserved_minutes,
       count(*) FILTER (traded.volume IS NULL) AS unbacked_minutes,
       count(*) FILTER (bar.high_px = traded.high_px AND bar.low_px = traded.low_px) AS matching_minutes,
       count(*) FILTER (bar.high_px <> traded.high_px OR bar.low_px <> traded.low_px) AS differing_minutes,
       coalesce(sum(traded.volume), 0) AS tick_volume, coalesce(sum(bar.volume), 0) AS served_volume
FROM distinct_served bar
FULL JOIN tick_bars traded USING (symbol, ts)
GROUP BY ALL
