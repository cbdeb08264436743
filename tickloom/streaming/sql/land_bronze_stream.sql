SELECT landing_hour, line, count(*) AS copies FROM $landed_lines GROUP BY ALL
