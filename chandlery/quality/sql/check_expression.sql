SELECT * FROM cinder_ohlc WHERE high < open OR high < close OR low > open OR low > close
