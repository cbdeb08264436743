-- Every tick's reference under every row of "rules", chosen among all of its candidates.
WITH prices AS (SELECT pair, ingested_at, epoch_us(ingested_at) AS micros, price FROM $distinct_ticks),
asked AS (
    SELECT *, micros - (lookback_minutes + max_gap_minutes)::BIGINT * 60000000 AS oldest,
           micros - (lookback_minutes - 2)::BIGINT * 60000000 AS youngest
    FROM prices, rules
), best AS (
    SELECT asked.* EXCLUDE (micros, oldest, youngest),
           arg_min({'time': candidate.ingested_at, 'price': candidate.price,
                    'age': (asked.micros - candidate.micros) // 60000000},
                   (abs((asked.micros - candidate.micros) // 60000000 - lookback_minutes), -candidate.micros)
           ) AS winner
    FROM asked
    LEFT JOIN (SELECT * FROM prices WHERE price IS NOT NULL) candidate
           ON candidate.pair = asked.pair AND candidate.micros BETWEEN oldest AND youngest
    GROUP BY ALL
)
SELECT * EXCLUDE (winner),
       winner.time AS reference_time,
       winner.price AS reference_price,
       winner.age AS actual_lookback_minutes,
       CASE WHEN winner.price <> 0 THEN round((price / winner.price - 1) * 100, 4) END AS percent_change,
       coalesce(winner.age > lookback_minutes + 5, false) AS is_gap_comparison
FROM best
