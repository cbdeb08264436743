WITH sided AS (
    SELECT *, row_number() OVER (PARTITION BY pair ORDER BY ingested_at)
              - row_number() OVER (PARTITION BY pair, vwap_position ORDER BY ingested_at) AS stretch
    FROM $gold_vwap_deviation
    WHERE price > 0 AND vwap_24h > 0 AND vwap_position <> 'AT_VWAP'
), stretches AS (
    SELECT pair, vwap_position, min(ingested_at) AS began, arg_min(price, ingested_at) AS price,
           count(*) AS size, max(abs(pct_from_vwap)) AS peak
    FROM sided
    GROUP BY pair, vwap_position, stretch
)
SELECT pair, began AS crossed_at, price, vwap_position AS new_position, lag(size) OVER in_order AS prior_ticks,
       (epoch_us(began) - epoch_us(lag(began) OVER in_order)) // 1000000 AS prior_seconds,
       lag(peak) OVER in_order AS prior_peak_pct
FROM stretches
WINDOW in_order AS (PARTITION BY pair ORDER BY began)
QUALIFY prior_ticks IS NOT NULL
