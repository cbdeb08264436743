SELECT pair, time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour_start, count(*) AS quote_count,
       avg(spread) AS mean_spread_bps, median(spread) AS median_spread_bps, max(spread) AS max_spread_bps,
       avg(ask_whole_lot_volume) AS mean_ask_lots, avg(bid_whole_lot_volume) AS mean_bid_lots
FROM $quote_spreads
GROUP BY ALL
