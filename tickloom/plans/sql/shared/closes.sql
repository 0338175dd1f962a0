-- uses: served
SELECT symbol, ts, close_px FROM served
WHERE close_px > 0
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY volume DESC, close_px DESC) = 1
