-- uses: frame_trades
SELECT epoch_ms(trade_ms // 60000 * 60000) AS ts, symbol, sum(volume) AS volume,
       first(last_px ORDER BY trade_ms // 1000, frame_id, item_no) AS open_px,
       max(last_px) AS high_px, min(last_px) AS low_px,
       last(last_px ORDER BY trade_ms // 1000, frame_id, item_no) AS close_px
FROM frame_trades
WHERE symbol IS NOT NULL AND last_px IS NOT NULL AND volume IS NOT NULL AND trade_ms BETWEEN 0 AND 253402300799999
GROUP BY ALL
