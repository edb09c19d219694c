-- uses: staged_candles
SELECT * FROM staged_candles WHERE venue = 'bramble'
