WITH shared AS (FROM $shared_returns WHERE other_pair = 'XBTUSD')
SELECT now.pair, now.window_start, count(*) AS window_count,
       CASE WHEN min(trail.x) < max(trail.x) AND min(trail.y) < max(trail.y) THEN corr(trail.x, trail.y) END
           AS correlation
FROM shared now
JOIN shared trail ON trail.pair = now.pair AND trail.window_start <= now.window_start
                 AND trail.window_start > now.window_start - INTERVAL 6 HOUR
GROUP BY now.pair, now.window_start
HAVING window_count >= 12
