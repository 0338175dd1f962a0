-- uses: distinct_served
SELECT symbol, ts + INTERVAL 1 MINUTE AS gap_start,
       lead(ts) OVER (PARTITION BY symbol, ts::DATE ORDER BY ts) - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', ts, gap_end)::INT AS missing_minutes
FROM distinct_served
QUALIFY missing_minutes > 0
