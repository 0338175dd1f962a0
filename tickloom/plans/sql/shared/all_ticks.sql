SELECT * REPLACE (trade_time AT TIME ZONE 'UTC' AS trade_time, sys_time AT TIME ZONE 'UTC' AS sys_time)
FROM ticks
