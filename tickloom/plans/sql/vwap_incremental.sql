WITH arrivals AS $ticks_by_run
SELECT * FROM (WITH ticks AS $beyond_the_mark SELECT * FROM $gold_vwap_deviation)
