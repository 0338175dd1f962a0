-- uses: frames
SELECT frame_id, item_no::INT AS item_no,
       CASE WHEN json_type(trade, '$.s') = 'VARCHAR' THEN trade ->> '$.s' END AS symbol,
       CASE WHEN json_type(trade, '$.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (trade ->> '$.p')::DOUBLE END AS last_px,
       CASE WHEN json_type(trade, '$.t') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(trade ->> '$.t' AS BIGINT) END AS trade_ms,
       CASE WHEN json_type(trade, '$.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (trade ->> '$.v')::DOUBLE END AS volume,
       CASE WHEN coalesce(json_type(trade, '$.c'), 'NULL') = 'NULL' THEN ''
            WHEN json_type(trade, '$.c') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(trade, '$.c[*]'))
            THEN trade ->> '$.c' END AS conditions,
       message_type
FROM (
    SELECT frame_id, message_type, unnest(trades) AS trade, generate_subscripts(trades, 1) - 1 AS item_no
    FROM (
        SELECT frame_id, frame -> '$.data[*]' AS trades,
               CASE WHEN json_type(frame, '$.type') = 'VARCHAR' THEN frame ->> '$.type' END AS message_type
        FROM frames
    )
)
