WITH alerts AS $gold_alerts,
candles AS (
    SELECT *, ARRAY(SELECT alert_type FROM alerts
                    WHERE alerts.pair = own.pair AND alert_time >= window_start AND alert_time < window_end) AS raised
    FROM $gold_ohlc own
)
SELECT quote_asset, window_start, count(*) AS pair_count,
       count(*) FILTER (direction = 'UP') AS up_pairs, count(*) FILTER (direction = 'DOWN') AS down_pairs,
       median(pct_change) AS median_pct_change,
       count(*) FILTER (list_contains(raised, 'DROP')) AS drop_pairs,
       count(*) FILTER (list_contains(raised, 'SPIKE')) AS spike_pairs
FROM candles JOIN listed_pairs USING (pair)
GROUP BY ALL
