-- The silver rows of "staged".
WITH survivors AS (
    SELECT pair, price, last_trade_volume, volume_today, volume_24h, vwap_today, vwap_24h, trades_today,
           trades_24h, low_today, low_24h, high_today, high_24h, open_today, ask_price, bid_price,
           bid_ask_spread, ingested_at, event_date
    FROM staged
    QUALIFY 1 = row_number() OVER (
        PARTITION BY pair, ingested_at
        ORDER BY price, last_trade_volume, volume_today, volume_24h, vwap_today, vwap_24h, trades_today,
                 trades_24h, low_today, low_24h, high_today, high_24h, open_today, ask_price, bid_price)
)
SELECT tick.*,
       earlier.ingested_at AS previous_ingested_at,
       (epoch_us(tick.ingested_at) - epoch_us(earlier.ingested_at)) // 1000000 AS seconds_since_last_tick
FROM survivors tick
ASOF LEFT JOIN survivors earlier ON tick.pair = earlier.pair AND tick.ingested_at > earlier.ingested_at
