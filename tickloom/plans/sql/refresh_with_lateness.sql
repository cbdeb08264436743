WITH taken AS (
    SELECT * FROM $screened_by_run WHERE NOT is_rejected
    QUALIFY coalesce(ingested_at > max(ingested_at) OVER (
        ORDER BY first_run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 60 MINUTE, true)
)
(WITH staged AS (FROM taken WHERE first_run <= 1) SELECT 1 AS run_no, * FROM $detailed_totals)
UNION ALL
(WITH staged AS (FROM taken WHERE first_run <= 2) SELECT 2 AS run_no, * FROM $detailed_totals)
UNION ALL
(WITH staged AS (FROM taken) SELECT 3 AS run_no, * FROM $detailed_totals)
