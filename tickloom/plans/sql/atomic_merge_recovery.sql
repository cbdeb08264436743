-- A change counts from the moment it is noted, so a table shows its new content between attempts.
WITH arrivals AS $ticks_by_run,
alerts AS (
    (WITH ticks AS (FROM arrivals WHERE first_run <= 1) SELECT 1 AS run_no, * FROM $gold_alerts)
    UNION ALL
    (WITH ticks AS (FROM arrivals WHERE first_run <= 2) SELECT 2 AS run_no, * FROM $gold_alerts)
    UNION ALL
    (WITH ticks AS (FROM arrivals) SELECT 3 AS run_no, * FROM $gold_alerts)
), totals AS (
    SELECT run_no, 'gold_alerts' AS model, event_date, count(*) AS row_count, sum(reference_price) AS value_sum
    FROM alerts GROUP BY ALL
    UNION ALL
    SELECT run_no, 'silver_prices', event_date, count(*), sum(price)
    FROM $silver_by_run JOIN (VALUES (1), (2), (3)) runs (run_no) ON first_run <= run_no GROUP BY ALL
)
SELECT run_no, model, event_date, coalesce(was.row_count, 0) AS rows_before,
       coalesce(now.row_count, 0) AS rows_between, coalesce(now.row_count, 0) AS row_count,
       coalesce(now.value_sum, 0) AS value_sum
FROM totals now
FULL JOIN (SELECT * REPLACE (run_no + 1 AS run_no) FROM totals WHERE run_no < 3) was
    USING (run_no, model, event_date)
