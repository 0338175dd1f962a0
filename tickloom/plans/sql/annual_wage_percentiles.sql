-- uses: cases
SELECT title, year(received_date)::INT AS received_year, count(*) AS cases,
       quantile_cont(annual_wage, 0.25) AS p25_wage,
       quantile_cont(annual_wage, 0.5) AS median_wage,
       quantile_cont(annual_wage, 0.75) AS p75_wage
FROM cases
WHERE annual_wage > 0 AND title IS NOT NULL
GROUP BY ALL
