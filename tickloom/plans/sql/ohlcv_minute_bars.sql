-- uses: tick_bars
SELECT strftime(ts, '%Y-%m-%d %H:%M') AS min_timestamp, symbol, volume,
       open_px AS open, high_px AS high, low_px AS low, close_px AS close
FROM tick_bars
