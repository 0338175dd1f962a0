SELECT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at),
       nullif(trim(regexp_replace(lower(job_title), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' '), '') AS title,
       lower(trim(case_status, ' ')) AS status
FROM visa_applications
