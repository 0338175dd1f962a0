-- uses: distinct_served
WITH hours AS (
    SELECT symbol, date_trunc('hour', ts) AS hour_start, sum(volume) AS volume FROM distinct_served GROUP BY ALL
)
SELECT hours.*, count(earlier.volume)::INT AS baseline_days, avg(earlier.volume) AS baseline_volume,
       hours.volume / nullif(baseline_volume, 0) AS volume_ratio
FROM hours
LEFT JOIN hours earlier
  ON earlier.symbol = hours.symbol AND date_diff('hour', earlier.hour_start, hours.hour_start) IN (24, 48, 72, 96, 120)
GROUP BY hours.symbol, hours.hour_start, hours.volume
