-- uses: minute_returns
SELECT symbol, ts::DATE AS trade_date, count(log_return) AS return_count, sqrt(sum(log_return ** 2)) AS volatility,
       sqrt(sum(log_return ** 2 * (log_return < 0)::INT)) AS downside_volatility, max(abs(log_return)) AS largest_move
FROM minute_returns
GROUP BY ALL
