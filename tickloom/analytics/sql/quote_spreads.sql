-- Every usable quote with its spread in basis points.
SELECT *, (ask_price - bid_price) / ((ask_price + bid_price) / 2) * 10000 AS spread
FROM $distinct_ticks
WHERE bid_price > 0 AND ask_price >= bid_price
