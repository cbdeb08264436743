WITH bronze_raw AS $scan_bronze_files,
screened AS $screened_ticks,
staged AS (FROM screened WHERE NOT is_rejected),
ticks AS $silver_of_staged
SELECT model, event_date, count(*) AS row_count, coalesce(sum(control), 0) AS value_sum
FROM (
    SELECT * FROM $gold_rows
    UNION ALL SELECT 'silver_prices', event_date, price FROM ticks
    UNION ALL SELECT 'quarantine', event_date, price FROM screened WHERE is_rejected
)
GROUP BY ALL
