-- The staged rows, and whether each goes to the quarantine.
SELECT *, price IS NULL OR pair NOT IN (SELECT pair FROM listed_pairs) AS is_rejected FROM $stage_ticks
