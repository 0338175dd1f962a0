-- uses: csv_bars
SELECT * FROM csv_bars
