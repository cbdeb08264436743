WITH arrivals AS $ticks_by_run
SELECT * FROM $index_by_run
