-- uses: visa_objects
SELECT msg_partition, msg_offset, arrived_at,
       record ->> '$.company' AS company,
       record ->> '$.year' AS filing_year,
       record ->> '$.quarter' AS filing_quarter,
       record ->> '$.symbol' AS symbol,
       record ->> '$.caseNumber' AS case_number,
       record ->> '$.caseStatus' AS case_status,
       dates[1] AS received_date,
       record ->> '$.visaClass' AS visa_class,
       record ->> '$.jobTitle' AS job_title,
       record ->> '$.socCode' AS soc_code,
       record ->> '$.fullTimePosition' AS full_time_position,
       dates[2] AS begin_date,
       dates[3] AS end_date,
       record ->> '$.employerName' AS employer_name,
       record ->> '$.worksiteAddress' AS worksite_address,
       record ->> '$.worksiteCity' AS worksite_city,
       record ->> '$.worksiteCounty' AS worksite_county,
       record ->> '$.worksiteState' AS worksite_state,
       record ->> '$.worksitePostalCode' AS worksite_postal_code,
       wages[1] AS wage_range_from,
       wages[2] AS wage_range_to,
       record ->> '$.wageUnitOfPay' AS wage_unit_of_pay,
       record ->> '$.wageLevel' AS wage_level,
       record ->> '$.h1bDependent' AS h1b_dependent
FROM (
    SELECT *,
           list_transform(record ->> ['$.receivedDate', '$.beginDate', '$.endDate'], lambda text:
               CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END) AS dates,
           list_transform(json_extract(record, ['$.wageRangeFrom', '$.wageRangeTo']), lambda wage:
               CASE WHEN regexp_full_match(wage, '[-+.0-9eE]+|"[-+.0-9]+"')
                    THEN try_cast(wage ->> '$' AS DOUBLE) END) AS wages
    FROM visa_objects
)
