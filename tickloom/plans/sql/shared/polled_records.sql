-- uses: responses
SELECT response_id, fetched_at, symbol, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS item_no
FROM (SELECT *, response ->> '$.symbol' AS symbol, response -> '$.data[*]' AS records FROM responses)
