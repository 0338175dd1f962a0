-- uses: cases
WITH filed AS (
    SELECT company, date_trunc('quarter', received_date)::DATE AS quarter_start, case_number, status
    FROM cases
    WHERE company IS NOT NULL AND received_date IS NOT NULL
), quarters AS (
    SELECT company,
           unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM filed
    GROUP BY company
)
SELECT *, denied / nullif(cases, 0) AS denial_rate,
       lag(cases, 4) OVER (PARTITION BY company ORDER BY quarter_start) AS cases_year_before,
       cases / nullif(cases_year_before, 0) AS growth_ratio
FROM (
    SELECT company, quarter_start, count(case_number) AS cases, count(*) FILTER (status = 'denied') AS denied
    FROM quarters LEFT JOIN filed USING (company, quarter_start)
    GROUP BY ALL
)
