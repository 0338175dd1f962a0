SELECT ts AT TIME ZONE 'UTC' AS ts, symbol, volume, open_px, high_px, low_px, close_px FROM stock_px
