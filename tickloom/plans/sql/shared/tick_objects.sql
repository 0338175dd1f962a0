-- Each string token in single quotes is rewritten with double ones before the payload is parsed.
SELECT * EXCLUDE (text), CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN json(text) END AS message
FROM (
    SELECT msg_partition, msg_offset, broker_time AT TIME ZONE 'UTC' AS broker_time, payload,
           array_to_string(list_transform(
               regexp_extract_all(try(decode(payload)), $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|.$$),
               lambda token: CASE WHEN token LIKE $$'%'$$
                                  THEN '"' || replace(replace(token[2:-2], $$\'$$, $$'$$), '"', '\"') || '"'
                                  ELSE token END), '') AS text
    FROM tick_topic
)
