-- uses: all_ticks
SELECT * FROM all_ticks WHERE last_px IS NOT NULL AND volume IS NOT NULL
