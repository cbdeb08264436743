-- Every row of "lines" with the bronze columns of its message.
SELECT * EXCLUDE (doc),
       doc IS NOT NULL AS is_object,
       doc ->> 'pair' AS pair,
       nullif((doc -> 'data')::VARCHAR, 'null') AS data,
       doc ->> 'ingestion_time' AS time_text,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(time_text || '+00' AS TIMESTAMPTZ) END AS ingestion_time
FROM (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS doc
    FROM lines
)
