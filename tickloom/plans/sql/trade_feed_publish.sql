-- uses: frame_trades
SELECT * FROM frame_trades
