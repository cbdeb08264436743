WITH objects AS (
    SELECT DATE '1970-01-01' + (epoch_us(ingestion_time) // 86400000000)::INT AS event_date,
           CASE WHEN json_valid(data) THEN CASE WHEN json_type(data) = 'OBJECT' THEN data::JSON END END AS doc
    FROM bronze_raw
    WHERE ingestion_time IS NOT NULL AND doc IS NOT NULL
), members AS (
    SELECT event_date, unnest(json_keys(doc)) AS member_name, unnest(json_extract(doc, '$.*')) AS member
    FROM objects
)
SELECT event_date, member_name,
       CASE WHEN json_type(member) = 'VARCHAR' THEN 'string'
            WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(json_type(member), 'NULL')) END AS json_kind,
       count(*) AS row_count,
       count(*) / (SELECT count(*) FROM objects WHERE objects.event_date = members.event_date) AS share,
       min(CASE WHEN json_type(member) = 'ARRAY' THEN json_array_length(member) END)::INT AS min_length,
       max(CASE WHEN json_type(member) = 'ARRAY' THEN json_array_length(member) END)::INT AS max_length
FROM members
GROUP BY event_date, member_name, json_kind
