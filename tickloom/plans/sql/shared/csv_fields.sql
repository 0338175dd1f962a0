-- Every field of a line as text, as a number and as a time.
SELECT *, string_split(line_text, ',') AS fields,
       list_transform(fields, lambda text:
           CASE WHEN regexp_full_match(text, '[-+.0-9eE]+') AND isfinite(try_cast(text AS DOUBLE))
                THEN text::DOUBLE END) AS numbers,
       list_transform(fields, lambda text:
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(text, '%Y-%m-%d %H:%M:%S') END) AS times
FROM tick_csv_lines
