-- uses: distinct_served, topic_bars
SELECT *, 'batch' AS layer FROM distinct_served
UNION ALL
SELECT *, 'speed' FROM topic_bars live
WHERE NOT EXISTS (FROM distinct_served bar WHERE bar.symbol = live.symbol AND bar.ts >= live.ts)
