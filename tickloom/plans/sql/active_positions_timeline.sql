-- uses: cases
WITH positions AS (
    SELECT company, begin_date, end_date FROM cases WHERE status = 'certified' AND begin_date <= end_date
)
SELECT company, change_date, count(*) FILTER (begin_date = change_date) AS begun,
       count(*) FILTER (end_date + 1 = change_date) AS lapsed,
       count(*) FILTER (change_date BETWEEN begin_date AND end_date) AS active
FROM (SELECT DISTINCT company, unnest([begin_date, end_date + 1]) AS change_date FROM positions)
JOIN positions USING (company)
GROUP BY ALL
