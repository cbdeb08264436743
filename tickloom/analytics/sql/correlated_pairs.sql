SELECT pair AS pair_a, other_pair AS pair_b, count(*) AS window_count, corr(x, y) AS correlation
FROM $shared_returns
WHERE pair < other_pair
GROUP BY pair, other_pair
HAVING window_count >= 12 AND min(x) < max(x) AND min(y) < max(y) AND correlation >= 0.8
