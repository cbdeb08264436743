WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([pair_a, pair_b]) AS one, unnest([pair_b, pair_a]) AS other FROM $correlated_pairs
), reachable (pair, member) AS (
    SELECT DISTINCT pair, pair FROM ticks
    UNION
    SELECT pair, other FROM reachable JOIN links ON one = member
)
SELECT pair, min(member) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = pair) AS link_count
FROM reachable
GROUP BY pair
