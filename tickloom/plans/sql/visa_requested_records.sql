-- uses: polled_records
SELECT response_id, item_no, coalesce(record ->> '$.company', symbol) AS company, received_date,
       record ->> '$.caseNumber' AS case_number, record ->> '$.jobTitle' AS job_title
FROM (
    SELECT *, try_cast(regexp_extract(record ->> '$.receivedDate', '^\d{4}-\d\d-\d\d$') AS DATE) AS received_date
    FROM polled_records
)
WHERE EXISTS (FROM visa_requests asked WHERE asked.company = symbol AND received_date BETWEEN date_from AND date_to)
