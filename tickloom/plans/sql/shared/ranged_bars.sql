-- uses: served
SELECT * FROM served
WHERE 0 < low_px AND low_px <= high_px
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY (volume, close_px, open_px, high_px, low_px) DESC) = 1
