-- The records that become lines, with the hour they land in.
SELECT strftime(make_timestamp(epoch_us(appended_at)), '%Y/%m/%d/%H') AS landing_hour, payload AS line, appended_at
FROM topic_records
WHERE NOT regexp_matches(payload, '[\r\n]')
