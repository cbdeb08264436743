WITH closes AS (
    SELECT *, round((price / open_today - 1) * 100, 4) AS pct_change
    FROM $distinct_ticks
    WHERE price > 0 AND open_today > 0
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY pair, event_date)
)
SELECT event_date, if(pct_change > 0, 'GAINER', 'LOSER') AS side,
       row_number() OVER (PARTITION BY event_date, side ORDER BY abs(pct_change) DESC, pair)::INT AS place,
       pair, open_today, price AS last_price, pct_change
FROM closes
WHERE pct_change <> 0
QUALIFY place <= 10
