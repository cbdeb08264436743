WITH rules AS (FROM alert_rules)
SELECT rule_id, pair, count(percent_change) AS compared,
       count(*) FILTER (percent_change <= drop_threshold) AS drops,
       count(*) FILTER (percent_change > drop_threshold AND percent_change >= spike_threshold) AS spikes,
       count(*) FILTER (is_gap_comparison AND (percent_change <= drop_threshold OR percent_change >= spike_threshold))
           AS gap_alerts
FROM $changes_per_rule
GROUP BY rule_id, pair
