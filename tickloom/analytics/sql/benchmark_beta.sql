SELECT pair, count(*) AS window_count,
       CASE WHEN min(y) < max(y) THEN covar_pop(x, y) / var_pop(y) END AS beta,
       CASE WHEN min(y) < max(y) AND min(x) < max(x) THEN corr(x, y) END AS correlation
FROM $shared_returns
WHERE other_pair = 'XBTUSD'
GROUP BY pair
HAVING window_count >= 12
