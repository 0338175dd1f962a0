-- uses: applications
SELECT job_title, date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS window_end,
       avg(wage_range_from) AS average_lower_bound
FROM applications
WHERE window_end <= (SELECT max(arrived_at) FROM applications)
GROUP BY ALL
