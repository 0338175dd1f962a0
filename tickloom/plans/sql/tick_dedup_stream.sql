-- uses: topic_ticks
SELECT DISTINCT symbol, trade_ms, last_px, volume FROM topic_ticks
