-- uses: all_ticks
SELECT symbol, trade_time, sys_time, msg_offset, last_px,
       max(trade_time) OVER (
           PARTITION BY symbol ORDER BY epoch_us(sys_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_trade,
       date_diff('second', trade_time, newest_trade) AS seconds_behind
FROM all_ticks
QUALIFY seconds_behind > 60
