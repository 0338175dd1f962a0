SELECT folder, file_name, line_no, ts, fields[2] AS symbol,
       numbers[1] AS volume, numbers[2] AS open_px, numbers[3] AS high_px, numbers[4] AS low_px, numbers[5] AS close_px,
       CASE WHEN len(fields) <> 7 THEN 'field_count'
            WHEN ts IS NULL THEN 'ts'
            WHEN fields[2] = '' THEN 'symbol'
            WHEN len(list_filter(numbers, lambda n: isfinite(n))) < 5 THEN 'number' END AS reason
FROM (
    SELECT *, string_split(line_text, chr(9)) AS fields,
           CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:\d\d')
                THEN try_strptime(fields[1], '%Y-%m-%d %H:%M') END AS ts,
           list_transform(fields[3:7], lambda text:
               CASE WHEN regexp_full_match(text, '[-+.0-9eE]+') THEN try_cast(text AS DOUBLE) END) AS numbers
    FROM bar_tsv_lines
    WHERE file_name LIKE '%.csv'
)
