-- uses: distinct_served
SELECT width_minutes, time_bucket(to_minutes(width_minutes), bar.ts) AS ts, symbol, sum(volume) AS volume,
       first(open_px ORDER BY bar.ts) AS open_px, max(high_px) AS high_px, min(low_px) AS low_px,
       last(close_px ORDER BY bar.ts) AS close_px, count(*) AS minutes
FROM (SELECT *, unnest([5, 60, 1440]) AS width_minutes FROM distinct_served) bar
GROUP BY ALL
