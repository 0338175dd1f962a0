-- uses: polled_records
SELECT record ->> '$.jobTitle' AS job_title, date_trunc('minute', fetched_at) + INTERVAL 1 MINUTE AS window_end,
       avg(try_cast(record ->> '$.wageRangeFrom' AS DOUBLE))
           FILTER (regexp_full_match(json_extract(record, '$.wageRangeFrom'), '[-+.0-9eE]+|"[-+.0-9]+"'))
           AS average_lower_bound
FROM polled_records
GROUP BY ALL
