-- uses: distinct_served
SELECT ts::DATE AS trade_date, * FROM distinct_served QUALIFY ts = max(ts) OVER (PARTITION BY symbol, trade_date)
