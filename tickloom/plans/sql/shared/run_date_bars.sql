-- uses: bar_lines
SELECT * EXCLUDE (reason) FROM bar_lines WHERE reason IS NULL AND contains(folder, '20240228')
