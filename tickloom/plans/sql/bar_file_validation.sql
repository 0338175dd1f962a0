-- uses: bar_lines
SELECT folder, file_name, line_no, coalesce(reason, 'price_order') AS reason, bar_lines.reason IS NULL AS loadable
FROM bar_lines
WHERE bar_lines.reason IS NOT NULL OR open_px NOT BETWEEN low_px AND high_px OR close_px NOT BETWEEN low_px AND high_px
