-- uses: responses
SELECT response_id, fetched_at, response ->> '$.symbol' AS symbol,
       CASE WHEN response IS NULL THEN 'unparsable'
            WHEN json_type(response, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            WHEN json_array_length(response, '$.data') = 0 THEN 'empty' END AS reason
FROM responses
WHERE reason IS NOT NULL
