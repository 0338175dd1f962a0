SELECT 'range' AS source, count(*) AS value_count, sum(n)::DECIMAL(38, 0) AS total FROM range(1, 100) numbers(n)
UNION ALL
SELECT 'events', count(*), coalesce(sum(event_id), 0)::DECIMAL(38, 0) FROM events
