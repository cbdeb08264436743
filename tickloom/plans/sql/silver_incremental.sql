WITH arrivals AS $ticks_by_run
SELECT * EXCLUDE (first_run) FROM $silver_by_run
