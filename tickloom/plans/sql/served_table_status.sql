-- uses: served
SELECT symbol, count(*) AS row_count, count(*) FILTER (ts >= TIMESTAMP '2024-02-28') AS rows_since,
       count(*) - count(DISTINCT (symbol, ts)) AS surplus_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       date_diff('minute', max(ts), (SELECT max(ts) FROM served)) AS minutes_behind
FROM served
GROUP BY ROLLUP (symbol)
