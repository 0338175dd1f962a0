-- uses: run_date_bars, served
SELECT * EXCLUDE (is_last)
FROM (SELECT *, line_no = max(line_no) OVER (PARTITION BY folder, file_name) AS is_last FROM run_date_bars) offer
WHERE NOT EXISTS (FROM served) OR (is_last AND NOT EXISTS (FROM served WHERE served.ts >= offer.ts))
