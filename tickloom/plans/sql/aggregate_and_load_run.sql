-- uses: tick_bars, served
SELECT *, false AS appended FROM served
UNION ALL
SELECT *, true FROM tick_bars bar
WHERE ts::DATE = DATE '2024-02-28' AND replace(symbol, ':', '') IN (SELECT symbol_key FROM tickers)
  AND NOT EXISTS (FROM served WHERE served.symbol = bar.symbol AND served.ts >= bar.ts)
