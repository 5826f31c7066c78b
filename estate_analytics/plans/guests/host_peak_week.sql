SELECT person_id, count(*) AS visits, max(in_week) AS peak_visits,
       first(visited_at ORDER BY in_week DESC, visited_at) AS peak_end
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY person_id ORDER BY epoch_us(visited_at) RANGE 168 * 3600000000 - 1 PRECEDING
    ) AS in_week
    FROM visit_log SEMI JOIN person USING (person_id) WHERE visited_at IS NOT NULL
)
GROUP BY person_id
