-- uses: applications
SELECT arrival_date, column_name, count(*) AS records, count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count, count(DISTINCT text) AS distinct_count
FROM (
    SELECT arrived_at::DATE AS arrival_date, COLUMNS(* EXCLUDE (record_id, arrived_at, title, status))::VARCHAR
    FROM (SELECT DISTINCT ON (record_id) * FROM applications)
)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (arrival_date))))
GROUP BY ALL
