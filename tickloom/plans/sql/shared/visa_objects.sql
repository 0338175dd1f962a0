-- Each string token in single quotes is rewritten with double ones before the payload is parsed.
SELECT msg_partition, msg_offset, broker_time AT TIME ZONE 'UTC' AS arrived_at, record
FROM (
    SELECT *, try(json(array_to_string(list_transform(
               regexp_extract_all(decode(payload), $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|.$$),
               lambda token: CASE WHEN token LIKE $$'%'$$
                                  THEN '"' || replace(replace(token[2:-2], $$\'$$, $$'$$), '"', '\"') || '"'
                                  ELSE token END), ''))) AS record
    FROM visa_topic
)
WHERE json_type(record) = 'OBJECT'
