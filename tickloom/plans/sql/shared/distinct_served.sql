-- uses: served
SELECT * FROM served
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY (volume, close_px, open_px, high_px, low_px) DESC) = 1
