-- uses: cases, applications
SELECT case_number, record_id, company, case_status, job_title, wage_range_from, first_seen, last_seen, records
FROM cases
JOIN (
    SELECT case_number, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
           count(DISTINCT record_id) AS records
    FROM applications
    GROUP BY ALL
) USING (case_number)
