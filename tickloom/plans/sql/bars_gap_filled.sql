-- uses: distinct_served
SELECT grid.ts, grid.symbol, if(grid.ts = bar.ts, volume, 0) AS volume,
       if(grid.ts = bar.ts, open_px, close_px) AS open_px, if(grid.ts = bar.ts, high_px, close_px) AS high_px,
       if(grid.ts = bar.ts, low_px, close_px) AS low_px, close_px, grid.ts <> bar.ts AS filled
FROM (
    SELECT symbol, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
    FROM distinct_served
    GROUP BY symbol, ts::DATE
) grid
ASOF JOIN distinct_served bar ON grid.symbol = bar.symbol AND grid.ts >= bar.ts
