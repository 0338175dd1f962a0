-- uses: cases
WITH offers AS (
    SELECT case_number, company, (soc_code[:7], wage_level, year(received_date)) AS market, ln(annual_wage) AS log_wage
    FROM cases
    WHERE annual_wage > 0 AND company IS NOT NULL AND soc_code IS NOT NULL AND wage_level IS NOT NULL
      AND received_date IS NOT NULL
), ratios AS (
    SELECT own.case_number, own.company, avg(own.log_wage - peer.log_wage) AS log_ratio
    FROM offers own
    LEFT JOIN offers peer ON peer.market = own.market AND peer.company <> own.company
    GROUP BY ALL
)
SELECT company, count(*) AS cases, count(log_ratio) AS compared_cases, exp(avg(log_ratio)) AS wage_ratio
FROM ratios
GROUP BY company
