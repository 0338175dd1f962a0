-- uses: topic_ticks
SELECT replace(symbol, ':', '') AS symbol_key, strftime(trade_time, '%Y%m%d') AS trade_date, symbol, last_px,
       strftime(trade_time, '%Y-%m-%d %H:%M:%S') AS trade_time, volume, conditions, message_type,
       strftime(broker_time, '%Y-%m-%d %H:%M:%S') AS sys_time, msg_offset
FROM topic_ticks
