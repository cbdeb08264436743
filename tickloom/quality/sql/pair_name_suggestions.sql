WITH names AS (
    SELECT pair, tick_count, false AS is_listed FROM $unlisted_pairs
    UNION ALL
    SELECT pair, NULL, true FROM listed_pairs
), narrowed AS (
    SELECT *, array_to_string([if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c)
                               FOR c IN string_split(pair, '')], '') AS name
    FROM names
), plain AS (
    SELECT * REPLACE (if(len(parts) = 1, parts[1], NULL) AS name)
    FROM (SELECT *, list_distinct(regexp_extract_all(upper(translate(name, ' /', '')), '[^,]+')) AS parts
          FROM narrowed)
)
SELECT pair, tick_count,
       (SELECT if(count(*) = 1, min(listed.pair), NULL) FROM plain listed
        WHERE listed.is_listed AND listed.name = own.name) AS suggested_pair
FROM plain own
WHERE NOT is_listed
