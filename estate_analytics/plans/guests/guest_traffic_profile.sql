SELECT *, visits / sum(visits) OVER whole_week AS share, visits = max(visits) OVER whole_week AS is_peak
FROM (
    SELECT building_id, CAST(isodow(visited_at) AS INT) AS day_of_week, CAST(hour(visited_at) AS INT) AS hour_of_day,
           count(*) AS visits, count(DISTINCT person_id) AS hosts
    FROM visit_log JOIN persons USING (person_id)
    WHERE visited_at IS NOT NULL AND known_building_id IS NOT NULL GROUP BY ALL
)
WINDOW whole_week AS (PARTITION BY building_id)
