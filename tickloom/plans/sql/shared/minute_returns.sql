-- uses: closes
SELECT bar.symbol, bar.ts, ln(bar.close_px / earlier.close_px) AS log_return
FROM closes bar
LEFT JOIN closes earlier ON earlier.symbol = bar.symbol AND earlier.ts = bar.ts - INTERVAL 1 MINUTE
