-- uses: applications
WITH polls AS (
    SELECT *, lag(status) OVER (PARTITION BY case_number ORDER BY arrived_at, record_id) AS status_before,
           (status IS DISTINCT FROM status_before)::INT AS changed
    FROM (SELECT DISTINCT case_number, arrived_at, record_id, status FROM applications)
    WHERE case_number IS NOT NULL AND status IS NOT NULL
), numbered AS (
    SELECT *, sum(changed) OVER (PARTITION BY case_number ORDER BY arrived_at, record_id)::INT AS version_no
    FROM polls
)
SELECT case_number, version_no, status, min(arrived_at) AS valid_from,
       lead(min(arrived_at)) OVER (PARTITION BY case_number ORDER BY version_no) AS valid_to, count(*) AS records
FROM numbered
GROUP BY case_number, version_no, status
