WITH finished_runs AS (SELECT unnest([1, 3]) AS finished)
SELECT * FROM $totals_by_run
