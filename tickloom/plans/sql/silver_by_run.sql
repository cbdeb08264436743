-- The silver rows that each run adds from "arrivals".
WITH taken AS $beyond_the_mark
(WITH staged AS (FROM taken WHERE first_run = 1) SELECT *, 1 AS first_run FROM $silver_of_staged)
UNION ALL
(WITH staged AS (FROM taken WHERE first_run = 2) SELECT *, 2 AS first_run FROM $silver_of_staged)
UNION ALL
(WITH staged AS (FROM taken WHERE first_run = 3) SELECT *, 3 AS first_run FROM $silver_of_staged)
