-- Each tick with the first of the three runs that sees it.
SELECT *, round((ask_price - bid_price)::VARCHAR::DECIMAL(38, 24), 4)::DOUBLE AS bid_ask_spread,
       CASE WHEN arrived_at < TIMESTAMPTZ '2026-03-03 00:10:00+00' THEN 1
            WHEN arrived_at < TIMESTAMPTZ '2026-03-05 12:10:00+00' THEN 2 ELSE 3 END AS first_run
FROM $distinct_ticks
