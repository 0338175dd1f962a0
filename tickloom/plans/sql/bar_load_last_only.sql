-- uses: last_only_lines
SELECT * FROM last_only_lines
