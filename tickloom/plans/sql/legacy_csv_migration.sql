-- uses: csv_fields
SELECT folder, file_name, line_no, fields[1] AS symbol, numbers[2] AS last_px, times[3] AS trade_time,
       numbers[4] AS volume,
       nullif(replace(replace(array_to_string(fields[5:-4], ','), ' ', ''), '''', '"'), '') AS conditions,
       nullif(fields[-3], '') AS message_type, times[-2] AS sys_time, try_cast(fields[-1] AS BIGINT) AS msg_offset
FROM csv_fields
WHERE len(fields) >= 8 AND symbol <> '' AND trade_time IS NOT NULL AND sys_time IS NOT NULL
  AND regexp_full_match(fields[-1], '[-+]?\d+') AND msg_offset IS NOT NULL
  AND (fields[2] = '' OR last_px IS NOT NULL) AND (fields[4] = '' OR volume IS NOT NULL)
