SELECT pair, previous_ingested_at AS gap_start, ingested_at AS gap_end, seconds_since_last_tick AS gap_seconds,
       gap_seconds // if(poll_seconds > 0, poll_seconds, 60) - 1 AS missed_polls
FROM $stream_tick_gaps
LEFT JOIN listed_pairs USING (pair)
WHERE gap_seconds > 3 * if(poll_seconds > 0, poll_seconds, 60)::BIGINT
