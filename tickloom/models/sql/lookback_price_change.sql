WITH rules AS (SELECT 30 AS lookback_minutes, 120 AS max_gap_minutes)
SELECT * EXCLUDE (lookback_minutes, max_gap_minutes) FROM $changes_per_rule
