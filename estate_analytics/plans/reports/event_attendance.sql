SELECT p.person_id, p.person_name AS attendee_name, p.apartment_no, e.event_name, e.event_day AS event_date,
       e.location, o.person_name AS organizer
FROM attendance a
JOIN persons p ON a.person_id = p.person_id
JOIN typed_events e ON a.event_id = e.event_id
JOIN person o ON e.organizer_id = o.person_id
WHERE p.apartment_no IS NOT NULL
