SELECT btc_time, eth_time, btc_price, eth_price,
       trunc((epoch_us(btc_time) - epoch_us(eth_time)) / 1000000)::BIGINT AS seconds_apart
FROM $indexed_matches
