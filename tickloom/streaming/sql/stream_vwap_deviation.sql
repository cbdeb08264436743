SELECT * FROM $gold_vwap_deviation
