WITH moments AS (
    SELECT building_id, 0 AS from_second FROM building
    UNION
    SELECT building_id, unnest([opens, closes]) FROM slots SEMI JOIN building USING (building_id)
),
levels AS (
    SELECT m.building_id, from_second, count(room) AS open_slots, CAST(coalesce(sum(s.places), 0) AS BIGINT) AS places
    FROM moments m
    LEFT JOIN slots s ON m.building_id = s.building_id AND (
        opens <= from_second AND from_second < closes
        OR closes < opens AND (opens <= from_second OR from_second < closes)
    )
    GROUP BY ALL
),
periods AS (
    SELECT * FROM levels
    QUALIFY [open_slots, places]
        IS DISTINCT FROM lag([open_slots, places]) OVER (PARTITION BY building_id ORDER BY from_second)
)
SELECT building_id, from_second,
       lead(from_second, 1, 86400) OVER (PARTITION BY building_id ORDER BY from_second) AS to_second, open_slots, places
FROM periods
