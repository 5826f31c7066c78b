SELECT e.event_id, e.event_name, count(p.person_id) AS attendees, count(DISTINCT p.apartment_no) AS apartments,
       count(*) FILTER (p.building_id <> o.building_id) AS from_other_buildings,
       count(*) FILTER (p.person_id = o.person_id) > 0 AS organizer_attended
FROM community_event e
LEFT JOIN persons o ON e.organizer_id = o.person_id
LEFT JOIN attendance a ON e.event_id = a.event_id
LEFT JOIN persons p ON a.person_id = p.person_id
GROUP BY e.event_id, e.event_name
