WITH participants AS (
    SELECT event_id, person_id FROM attendance
    UNION
    SELECT event_id, person_id FROM community_event JOIN person ON organizer_id = person_id
),
nearby AS (
    SELECT event_id, person_id FROM participants JOIN typed_events USING (event_id) JOIN visit_log USING (person_id)
    WHERE visited_at BETWEEN starts_at - INTERVAL 2 HOUR AND starts_at + INTERVAL 2 HOUR
)
SELECT event_id, starts_at, count(person_id) AS guest_visits, count(DISTINCT person_id) AS hosts
FROM typed_events LEFT JOIN nearby USING (event_id)
WHERE starts_at IS NOT NULL
GROUP BY event_id, starts_at
