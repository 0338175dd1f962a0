-- uses: cases
SELECT worksite_state, visa_class, wage_level, count(*) AS cases, count(DISTINCT company) AS companies,
       avg(annual_wage) AS mean_wage
FROM (
    SELECT coalesce(nullif(upper(trim(worksite_state, ' ')), ''), 'UNKNOWN') AS worksite_state,
           coalesce(nullif(upper(trim(visa_class, ' ')), ''), 'UNKNOWN') AS visa_class,
           coalesce(nullif(upper(trim(wage_level, ' ')), ''), 'UNKNOWN') AS wage_level, company, annual_wage
    FROM cases
    WHERE annual_wage > 0
)
GROUP BY CUBE (worksite_state, visa_class, wage_level)
HAVING count(*) > 0
