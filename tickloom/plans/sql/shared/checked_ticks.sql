-- uses: tick_objects
SELECT *,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN message IS NULL THEN 'unparsable'
            WHEN json_type(message, '$.symbol') IS DISTINCT FROM 'VARCHAR' THEN 'symbol'
            WHEN coalesce(json_type(message, '$.last_px'), '') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'last_px'
            WHEN coalesce(json_type(message, '$.timestamp'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'timestamp'
            WHEN (message ->> '$.timestamp')::HUGEINT NOT BETWEEN 0 AND 253402300799999 THEN 'timestamp'
            WHEN coalesce(json_type(message, '$.volume'), '') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'volume'
       END AS reason
FROM tick_objects
