SELECT pair,
       replace(strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
           AS ingestion_time,
       json_extract_string(data, '$.a[0]') AS ask_text,
       json_object('pair', pair, 'data', data::JSON, 'ingestion_time', ingestion_time)::VARCHAR AS message
FROM $response_outcomes
WHERE outcome = 'PUBLISHED'
