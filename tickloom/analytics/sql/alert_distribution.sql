SELECT alert_type, count(*) AS alert_count, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT pair) AS pair_count, count(*) FILTER (is_gap_comparison) AS gap_count,
       max(abs(percent_change)) AS largest_move
FROM $gold_alerts
GROUP BY alert_type
