-- uses: applications
SELECT *, wage_range_from * CASE lower(trim(wage_unit_of_pay, ' '))
              WHEN 'year' THEN 1 WHEN 'month' THEN 12 WHEN 'bi-weekly' THEN 26 WHEN 'week' THEN 52 WHEN 'hour' THEN 2080
          END AS annual_wage
FROM applications
WHERE case_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY arrived_at DESC, record_id DESC) = 1
