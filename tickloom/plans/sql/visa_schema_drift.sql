-- uses: polled_records
SELECT field_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list'
                 WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_kind,
       field_name IN ('company', 'year', 'quarter', 'symbol', 'caseNumber', 'caseStatus', 'receivedDate', 'visaClass',
                      'jobTitle', 'socCode', 'fullTimePosition', 'beginDate', 'endDate', 'employerName',
                      'worksiteAddress', 'worksiteCity', 'worksiteCounty', 'worksiteState', 'worksitePostalCode',
                      'wageRangeFrom', 'wageRangeTo', 'wageUnitOfPay', 'wageLevel', 'h1bDependent') AS declared,
       count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
    SELECT fetched_at, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM polled_records
)
GROUP BY ALL
