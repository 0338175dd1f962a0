-- uses: csv_bars, served
SELECT ts, symbol, volume, open AS open_px, high AS high_px, low AS low_px, close AS close_px,
       NOT EXISTS (FROM served)
           OR (ts = max(ts) OVER (PARTITION BY symbol) AND ts > (SELECT max(ts) FROM served)) AS appended
FROM (SELECT *, strptime(min_timestamp, '%Y-%m-%d %H:%M') AS ts FROM csv_bars)
