-- The rows of "arrivals" that are newer than everything earlier runs saw.
SELECT * FROM arrivals
QUALIFY coalesce(ingested_at > max(ingested_at) OVER (
    ORDER BY first_run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
