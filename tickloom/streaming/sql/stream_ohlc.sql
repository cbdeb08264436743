SELECT * FROM $gold_ohlc
