-- uses: applications, all_ticks
WITH prices AS (
    SELECT symbol, trade_time, last(last_px ORDER BY msg_offset, last_px) AS price
    FROM all_ticks WHERE last_px > 0 GROUP BY ALL
), arrivals AS (
    FROM applications
    WHERE case_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY arrived_at, record_id) = 1
)
SELECT case_number, company, arrived_at, at_arrival.trade_time AS price_time, at_arrival.price AS arrival_px,
       later.price AS later_px, later_px / arrival_px AS price_ratio
FROM arrivals
ASOF LEFT JOIN prices at_arrival ON company = at_arrival.symbol AND arrived_at >= at_arrival.trade_time
ASOF LEFT JOIN prices later ON company = later.symbol AND arrived_at + INTERVAL 1 HOUR >= later.trade_time
