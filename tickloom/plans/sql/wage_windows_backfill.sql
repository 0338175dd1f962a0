-- uses: applications
SELECT job_title, date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS window_end,
       avg(wage_range_from) AS average_lower_bound, count(*) AS records, count(wage_range_from) AS wages
FROM applications
GROUP BY ALL
