-- uses: typed_visas
SELECT company, case_status, count(*) AS records, max(received_date) AS latest_received,
       avg(wage_range_from) AS average_lower_bound
FROM typed_visas
GROUP BY ALL
