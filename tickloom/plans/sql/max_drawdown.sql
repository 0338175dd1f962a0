-- uses: closes
SELECT symbol, (SELECT min(ts) FROM closes WHERE symbol = trough.symbol AND close_px = peak_px) AS peak_ts, peak_px,
       ts AS trough_ts, close_px AS trough_px, 1 - close_px / peak_px AS drawdown,
       (SELECT min(ts) FROM closes
        WHERE symbol = trough.symbol AND ts > trough.ts AND close_px >= peak_px) AS recovered_ts
FROM (
    FROM (SELECT *, max(close_px) OVER (PARTITION BY symbol ORDER BY ts) AS peak_px FROM closes)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close_px / peak_px, ts) = 1
) trough
