-- uses: cases
SELECT company, row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, title)::INT AS place, title,
       count(*) AS cases, count(*) / sum(count(*)) OVER (PARTITION BY company) AS case_share
FROM cases
WHERE company IS NOT NULL AND title IS NOT NULL
GROUP BY company, title
QUALIFY place <= 5
