-- uses: run_date_bars, served, last_only_lines
SELECT symbol, count(*) AS new_bars, count(*) FILTER (lost) AS lost_bars, min(ts) FILTER (lost) AS first_lost
FROM (
    SELECT DISTINCT symbol, ts, (symbol, ts) NOT IN (SELECT (symbol, ts) FROM last_only_lines) AS lost
    FROM run_date_bars offer
    WHERE NOT EXISTS (FROM served WHERE served.symbol = offer.symbol AND served.ts >= offer.ts)
)
GROUP BY symbol
