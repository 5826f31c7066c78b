WITH activities AS (
    SELECT lower(rtrim(activity_id, ' ')) AS activity_key, min(activity_name) AS activity_name
    FROM recreation_room WHERE activity_id IS NOT NULL GROUP BY ALL
),
good_activities AS (
    SELECT activity_key FROM activities WHERE length(activity_key) <= 20 AND length(rtrim(activity_name, ' ')) <= 60
),
counted(table_name, offered, loaded) AS (
    SELECT 'building', (SELECT count(*) FROM building), count(*) FROM good_buildings
    UNION ALL SELECT 'apartment', (SELECT count(*) FROM apartment), count(*) FROM good_apartments
    UNION ALL SELECT 'contractor', (SELECT count(*) FROM contractor), count(*) FROM good_contractors
    UNION ALL SELECT 'service', (SELECT count(*) FROM service), count(*) FROM good_services
    UNION ALL SELECT 'monthly_bill', (SELECT count(*) FROM monthly_bill), count(*) FROM good_bills
    UNION ALL SELECT 'person', (SELECT count(*) FROM person), count(*) FROM good_persons
    UNION ALL SELECT 'community_event', (SELECT count(*) FROM community_event), count(*) FROM good_events
    UNION ALL SELECT 'activity', (SELECT count(*) FROM activities), count(*) FROM good_activities
    UNION ALL
    SELECT 'event_attendee', (SELECT count(*) FROM event_attendee), count(*)
    FROM attendance SEMI JOIN good_persons USING (person_id) SEMI JOIN good_events USING (event_id)
    UNION ALL
    SELECT 'guest_visit', (SELECT count(*) FROM guest_visit), count(*)
    FROM visit_log SEMI JOIN good_persons USING (person_id)
    UNION ALL
    SELECT 'parking', (SELECT count(*) FROM parking), count(DISTINCT lower(rtrim(parking_id, ' '))) FROM parking
    WHERE length(rtrim(parking_id, ' ')) <= 20 AND lower(parking_type) IN ('0', '1', 'false', 'true')
      AND lower(rtrim(apartment_no, ' ')) IN (SELECT lower(rtrim(apartment_no, ' ')) FROM good_apartments)
    UNION ALL
    SELECT 'staff', (SELECT count(*) FROM staff), count(*) FROM staff SEMI JOIN good_buildings USING (building_id)
    WHERE length(rtrim(designation, ' ')) <= 40 AND length(rtrim(staff_name, ' ')) <= 255
    UNION ALL
    SELECT 'recreation_room', (SELECT count(*) FROM recreation_room), count(DISTINCT lower(rtrim(room_no, ' ')))
    FROM recreation_room SEMI JOIN good_buildings USING (building_id)
    WHERE length(rtrim(room_no, ' ')) <= 20 AND occupancy IS NOT NULL
      AND start_time IN (SELECT text FROM readable_times) AND end_time IN (SELECT text FROM readable_times)
      AND lower(rtrim(activity_id, ' ')) IN (FROM good_activities)
)
SELECT *, offered - loaded AS rejected FROM counted
