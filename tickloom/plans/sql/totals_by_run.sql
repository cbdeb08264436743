-- The totals after each of three refreshes. Alerts, deviations and the index change only in
-- the "finished_runs".
WITH screened AS $screened_by_run,
silver AS (
    WITH arrivals AS (FROM screened WHERE NOT is_rejected) SELECT * FROM $silver_by_run
), arrivals AS (FROM silver),
runs AS (
    SELECT run_no, max(finished) AS finished
    FROM (VALUES (1), (2), (3)) numbers (run_no) JOIN finished_runs ON finished <= run_no
    GROUP BY run_no
), stored_rows AS (
    SELECT run_no, 'silver_prices' AS model, price AS control FROM silver JOIN runs ON first_run <= run_no
    UNION ALL
    SELECT run_no, 'gold_vwap_deviation', vwap_24h FROM silver JOIN runs ON first_run <= finished
    UNION ALL
    SELECT run_no, 'gold_ohlc', arg_max(close_price, written_run)
    FROM $candles_by_run JOIN runs ON written_run <= run_no
    GROUP BY run_no, pair, window_start
    UNION ALL
    SELECT run_no, 'gold_alerts', arg_max(reference_price, written_run)
    FROM $alerts_by_run JOIN runs ON written_run <= finished
    GROUP BY run_no, pair, alert_time
    UNION ALL
    SELECT runs.run_no, 'gold_price_index', eth_price FROM $index_by_run states JOIN runs ON states.run_no = finished
)
SELECT runs.run_no, models.model, count(stored_rows.model) AS row_count, coalesce(sum(control), 0) AS value_sum
FROM runs
CROSS JOIN unnest(['silver_prices', 'gold_ohlc', 'gold_alerts', 'gold_vwap_deviation', 'gold_price_index'])
    AS models (model)
LEFT JOIN stored_rows ON stored_rows.run_no = runs.run_no AND stored_rows.model = models.model
GROUP BY runs.run_no, models.model
