-- uses: polled_records
SELECT response_id, item_no, coalesce(record ->> '$.company', symbol) AS company,
       record ->> '$.caseNumber' AS case_number, record ->> '$.caseStatus' AS case_status,
       record ->> '$.jobTitle' AS job_title, record ->> '$.receivedDate' AS received_date,
       (len(list_filter(json_type(record, '$.*'), lambda kind: kind <> 'NULL'))
        + ((record ->> '$.company') IS NULL AND symbol IS NOT NULL)::INT)::INT AS filled_keys
FROM polled_records
