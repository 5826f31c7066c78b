WITH former AS (SELECT person_id FROM persons WHERE tenant_count = 0),
lost_events AS (
    SELECT lower(rtrim(event_id, ' ')) AS event_key FROM community_event WHERE organizer_id IN (FROM former)
),
kept_attendance AS (FROM event_attendee ANTI JOIN lost_events ON lower(rtrim(event_id, ' ')) = event_key)
SELECT person_id, erased,
       if(erased, 0, (SELECT count(*) FROM guest_visit v WHERE v.person_id = p.person_id)) AS visit_rows,
       if(erased, 0, (SELECT count(*) FROM kept_attendance a WHERE a.person_id = p.person_id)) AS attendance_rows,
       if(erased, 0, (SELECT count(*) FROM community_event WHERE organizer_id = p.person_id)) AS events_organized
FROM (SELECT person_id, person_id IN (FROM former) AS erased FROM person) p
