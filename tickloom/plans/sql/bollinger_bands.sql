-- uses: closes
SELECT *, CASE WHEN count(*) OVER recent = 20 THEN avg(close_px) OVER recent END AS moving_average,
       moving_average + 2 * stddev_pop(close_px) OVER recent AS upper_band,
       moving_average - 2 * stddev_pop(close_px) OVER recent AS lower_band
FROM closes
WINDOW recent AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING)
