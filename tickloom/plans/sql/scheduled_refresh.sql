WITH finished_runs AS (SELECT unnest([1, 2, 3]) AS finished)
SELECT * FROM $totals_by_run
