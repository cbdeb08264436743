SELECT pair, event_date, count(*) AS tick_count,
       count(*) FILTER (nonpositive) AS nonpositive_price,
       count(*) FILTER (crossed) AS crossed_quote,
       count(*) FILTER (stray_price) AS price_out_of_range,
       count(*) FILTER (stray_vwap) AS vwap_out_of_range,
       count(*) FILTER (excess) AS today_exceeds_24h,
       count(*) FILTER (nonpositive OR crossed OR stray_price OR stray_vwap OR excess) AS bad_ticks
FROM (
    SELECT pair, event_date, price <= 0 AS nonpositive, bid_price > ask_price AS crossed,
           price NOT BETWEEN low_24h AND high_24h AS stray_price,
           vwap_24h NOT BETWEEN low_24h AND high_24h AS stray_vwap,
           volume_today > volume_24h OR trades_today > trades_24h AS excess
    FROM $distinct_ticks
)
GROUP BY ALL
