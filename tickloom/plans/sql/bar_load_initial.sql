-- uses: run_date_bars
SELECT * EXCLUDE (folder, file_name, line_no), ts::DATE AS trade_date FROM run_date_bars
