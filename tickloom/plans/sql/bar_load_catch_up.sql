-- uses: run_date_bars, served
SELECT * EXCLUDE (folder, file_name, line_no)
FROM run_date_bars offer
WHERE NOT EXISTS (FROM served WHERE served.symbol = offer.symbol AND served.ts >= offer.ts)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY (volume, close_px, open_px, high_px, low_px) DESC) = 1
