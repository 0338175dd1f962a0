SELECT symbol, code, count(*) AS tick_count, sum(volume) AS volume, count(*) / max(symbol_ticks) AS tick_share
FROM (
    SELECT symbol, volume, symbol_ticks, unnest(
        CASE WHEN coalesce(conditions, '') = '' OR parsed = '[]' THEN ['(none)']
             WHEN json_type(parsed) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(parsed, '$[*]'))
             THEN list_distinct(parsed ->> '$[*]')
             ELSE ['(unreadable)'] END) AS code
    FROM (SELECT *, try(json(conditions)) AS parsed, count(*) OVER (PARTITION BY symbol) AS symbol_ticks FROM ticks)
)
GROUP BY ALL
