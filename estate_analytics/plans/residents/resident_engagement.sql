SELECT person_id, coalesce(a.n, 0) AS events_attended, coalesce(o.n, 0) AS events_organized,
       coalesce(v.n, 0) AS guest_visits, greatest(a.latest, o.latest, v.latest) AS last_active
FROM person
LEFT JOIN (SELECT person_id, count(*) AS n, max(event_day) AS latest FROM attendance GROUP BY 1) a USING (person_id)
LEFT JOIN (
    SELECT organizer_id AS person_id, count(*) AS n, max(event_day) AS latest FROM typed_events GROUP BY 1
) o USING (person_id)
LEFT JOIN (
    SELECT person_id, count(*) AS n, CAST(max(visited_at) AS DATE) AS latest FROM visit_log GROUP BY 1
) v USING (person_id)
