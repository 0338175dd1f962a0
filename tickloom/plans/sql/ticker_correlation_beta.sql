-- uses: minute_returns
SELECT base.symbol AS benchmark_symbol, other.symbol, count(*) AS common_minutes,
       CASE WHEN count(DISTINCT base.log_return) > 1 AND count(DISTINCT other.log_return) > 1
            THEN corr(other.log_return, base.log_return) END AS correlation,
       CASE WHEN count(DISTINCT base.log_return) > 1 THEN regr_slope(other.log_return, base.log_return) END AS beta
FROM minute_returns base
JOIN minute_returns other ON other.ts = base.ts AND other.symbol <> base.symbol
WHERE replace(base.symbol, ':', '') IN (SELECT symbol_key FROM tickers)
  AND base.log_return IS NOT NULL AND other.log_return IS NOT NULL
GROUP BY base.symbol, other.symbol
HAVING count(*) >= 20
