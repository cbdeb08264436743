-- Each tick once, with its UTC date.
SELECT DISTINCT COLUMNS(lambda name: name <> 'event_date'),
       DATE '1970-01-01' + (epoch_us(ingested_at) // 86400000000)::INT AS event_date
FROM ticks
