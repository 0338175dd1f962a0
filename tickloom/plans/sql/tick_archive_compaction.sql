-- uses: all_ticks
SELECT replace(symbol, ':', '') AS symbol_key, trade_time::DATE AS trade_date,
       sum(copies)::BIGINT AS rows_before, count(*) AS rows_after, sum(volume) AS volume_after
FROM (SELECT *, count(*) AS copies FROM all_ticks GROUP BY ALL)
GROUP BY ALL
