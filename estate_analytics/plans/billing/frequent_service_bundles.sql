WITH RECURSIVE taken AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS takers, count(DISTINCT apartment_no) OVER () AS baskets
    FROM (SELECT DISTINCT apartment_no, kind FROM charges WHERE apartment_no IS NOT NULL AND kind IS NOT NULL)
),
subsets AS (
    SELECT apartment_no, [kind] AS items, takers / baskets AS by_chance, baskets FROM taken WHERE 20 * takers >= baskets
    UNION ALL
    SELECT s.apartment_no, list_append(items, kind), by_chance * takers / s.baskets, s.baskets
    FROM subsets s JOIN taken t ON s.apartment_no = t.apartment_no AND kind > items[-1]
    QUALIFY 20 * count(*) OVER (PARTITION BY items, kind) >= s.baskets
)
SELECT array_to_string(items, ' + ') AS bundle, CAST(len(items) AS INT) AS kinds, count(*) AS apartments,
       count(*) / any_value(baskets) / any_value(by_chance) AS lift
FROM subsets WHERE len(items) >= 2
GROUP BY items
