WITH compared AS (
    SELECT 'gold_ohlc' AS model, event_date, stored.tick_count IS NOT NULL AS is_stored,
           due.tick_count IS NOT NULL AS is_due, stored IS DISTINCT FROM due AS differs
    FROM $ohlc_incremental AS stored FULL JOIN $gold_ohlc AS due USING (event_date, pair, window_start)
    UNION ALL
    SELECT 'gold_alerts', event_date, stored.alert_type IS NOT NULL,
           due.alert_type IS NOT NULL, stored IS DISTINCT FROM due
    FROM $alerts_incremental AS stored FULL JOIN $gold_alerts AS due USING (event_date, pair, alert_time)
)
SELECT model, event_date,
       count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS missing_rows,
       count(*) FILTER (NOT is_due) AS surplus_rows,
       count(*) FILTER (is_stored AND is_due AND differs) AS changed_rows,
       bool_or(differs) AS needs_backfill
FROM compared
GROUP BY model, event_date
