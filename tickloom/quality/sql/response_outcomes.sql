-- Every response with its outcome and the first value of its result.
SELECT * EXCLUDE (doc),
       CASE WHEN json_type(doc, '$.result') = 'OBJECT'
            THEN nullif(json_extract(doc, '$.result.*')[1]::VARCHAR, 'null') END AS data,
       CASE WHEN body IS NULL THEN 'NO_ANSWER'
            WHEN doc IS NULL THEN 'MALFORMED'
            WHEN (doc -> 'error')::VARCHAR NOT IN ('null', '[]') THEN 'ERROR'
            WHEN data IS NULL THEN 'EMPTY'
            ELSE 'PUBLISHED' END AS outcome
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM ticker_responses
)
