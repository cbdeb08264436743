SELECT start_no, landing_hour, count(*) AS lines_total, sum(strlen(line))::BIGINT AS bytes_total,
       count(*) FILTER (landed_in = start_no) AS lines_added
FROM (SELECT *, if(appended_at < TIMESTAMPTZ '2026-03-03 00:10:00+00', 1, 2) AS landed_in FROM $landed_lines)
JOIN (VALUES (1), (2), (3)) starts (start_no) ON landed_in <= start_no
GROUP BY start_no, landing_hour
