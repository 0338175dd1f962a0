-- uses: all_ticks
SELECT venue, hour_start, tick_count,
       delays[(tick_count * 50 + 99) // 100] AS p50_seconds,
       delays[(tick_count * 95 + 99) // 100] AS p95_seconds,
       delays[(tick_count * 99 + 99) // 100] AS p99_seconds,
       delays[-1] AS max_seconds, early_ticks, next_day_ticks
FROM (
    SELECT regexp_extract(symbol, '^([^:]*):', 1) AS venue, date_trunc('hour', sys_time) AS hour_start,
           count(*) AS tick_count, list_sort(list(date_diff('second', trade_time, sys_time))) AS delays,
           count(*) FILTER (sys_time < trade_time) AS early_ticks,
           count(*) FILTER (sys_time::DATE > trade_time::DATE) AS next_day_ticks
    FROM all_ticks
    GROUP BY ALL
)
