-- uses: all_ticks
SELECT * FROM all_ticks WHERE last_px > 0 AND volume > 0
