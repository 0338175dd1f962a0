-- uses: csv_fields
SELECT fields[3][:16] AS min_timestamp, fields[1] AS symbol, sum(numbers[4]) AS volume,
       first(numbers[2] ORDER BY times[3], folder, file_name, line_no) AS open,
       max(numbers[2]) AS high, min(numbers[2]) AS low,
       last(numbers[2] ORDER BY times[3], folder, file_name, line_no) AS close
FROM csv_fields
WHERE file_name IN (SELECT symbol_key || '_20240228.csv' FROM tickers)
  AND fields[1] <> '' AND numbers[2] IS NOT NULL AND times[3] IS NOT NULL AND numbers[4] IS NOT NULL
GROUP BY ALL
