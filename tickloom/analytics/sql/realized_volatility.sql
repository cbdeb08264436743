SELECT *
FROM (
    SELECT pair, event_date, count(*) AS return_count, 100 * sqrt(sum(log_return * log_return)) AS volatility_pct
    FROM $log_returns
    GROUP BY ALL
)
JOIN (
    SELECT pair, event_date, max((1 - price / peak) * 100) AS max_drawdown_pct
    FROM (SELECT *, max(price) OVER (PARTITION BY pair, event_date ORDER BY ingested_at) AS peak
          FROM $distinct_ticks WHERE price > 0)
    GROUP BY ALL
) USING (pair, event_date)
