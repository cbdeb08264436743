-- Every XBTUSD and ETHUSD tick less than 31 seconds apart, with both prices on a base of 100.
WITH unique_ticks AS $distinct_ticks,
matches AS (
    SELECT btc.ingested_at AS btc_time, eth.ingested_at AS eth_time, btc.price AS btc_price,
           eth.price AS eth_price, btc.event_date
    FROM unique_ticks btc, unique_ticks eth
    WHERE btc.pair = 'XBTUSD' AND eth.pair = 'ETHUSD'
      AND abs(epoch_us(btc.ingested_at) - epoch_us(eth.ingested_at)) < 31000000
)
SELECT *,
       btc_price / (SELECT nullif(btc_price, 0) FROM matches ORDER BY btc_time LIMIT 1) * 100 AS btc_indexed,
       eth_price / (SELECT nullif(eth_price, 0) FROM matches ORDER BY eth_time LIMIT 1) * 100 AS eth_indexed
FROM matches
