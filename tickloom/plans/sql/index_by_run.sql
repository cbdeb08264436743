-- The index over the "arrivals" that each run sees.
(WITH ticks AS (FROM arrivals WHERE first_run <= 1) SELECT 1 AS run_no, * FROM $gold_price_index)
UNION ALL
(WITH ticks AS (FROM arrivals WHERE first_run <= 2) SELECT 2 AS run_no, * FROM $gold_price_index)
UNION ALL
(WITH ticks AS (FROM arrivals) SELECT 3 AS run_no, * FROM $gold_price_index)
