-- Definitions that every job's SQL may use. Outer joins keep all rows: a null apartment_no, service_id,
-- contractor_id or known_building_id means that the parent is unknown.
WITH services AS (
    SELECT s.service_id, s.service_name, lower(rtrim(s.service_name, ' ')) AS kind, s.cost,
           s.contractor_id AS given_contractor_id, c.contractor_id, c.contract_end
    FROM service s
    LEFT JOIN contractor c ON lower(rtrim(s.contractor_id, ' ')) = lower(rtrim(c.contractor_id, ' '))
),
apartments AS (
    SELECT a.*, b.building_id AS known_building_id
    FROM apartment a LEFT JOIN building b ON a.building_id = b.building_id
),
charges AS (
    SELECT b.receipt_no, b.bill_date, CAST(date_trunc('month', b.bill_date) AS DATE) AS bill_month,
           b.batch_id, b.received_at, b.apartment_no AS given_apartment_no, b.service_id AS given_service_id,
           lower(rtrim(b.apartment_no, ' ')) AS apartment_key, lower(rtrim(b.service_id, ' ')) AS service_key,
           a.*, s.*, coalesce(s.cost, 0) AS price
    FROM monthly_bill b
    LEFT JOIN apartments a ON lower(rtrim(b.apartment_no, ' ')) = lower(rtrim(a.apartment_no, ' '))
    LEFT JOIN services s ON lower(rtrim(b.service_id, ' ')) = lower(rtrim(s.service_id, ' '))
),
persons AS (
    SELECT p.person_id, p.ssn, lower(rtrim(p.ssn, ' ')) AS ssn_key, p.person_name, p.phone,
           coalesce(regexp_full_match(p.phone, '[1-9][0-9]{2}-[0-9]{3}-[0-9]{4}'), false) AS phone_ok,
           p.apartment_no AS given_apartment_no, a.*
    FROM person p LEFT JOIN apartments a ON lower(rtrim(p.apartment_no, ' ')) = lower(rtrim(a.apartment_no, ' '))
),
readable_times AS (
    SELECT text, CAST(epoch(TRY_CAST(text AS TIME)) AS INT) AS seconds
    FROM (
        SELECT event_time AS text FROM community_event
        UNION SELECT start_time FROM recreation_room
        UNION SELECT end_time FROM recreation_room
    )
    WHERE regexp_full_match(text, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
),
typed_events AS (
    SELECT e.*, t.seconds,
           CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND event_date >= '0001'
                THEN TRY_CAST(event_date AS DATE) END AS event_day,
           event_day + to_seconds(t.seconds) AS starts_at
    FROM community_event e LEFT JOIN readable_times t ON e.event_time = t.text
),
signups AS (
    SELECT p.person_id, e.event_id, e.organizer_id, e.event_day, l.event_id AS given_event_id
    FROM event_attendee l
    LEFT JOIN person p ON l.person_id = p.person_id
    LEFT JOIN typed_events e ON lower(rtrim(l.event_id, ' ')) = lower(rtrim(e.event_id, ' '))
),
attendance AS (
    SELECT DISTINCT person_id, event_id, organizer_id, event_day
    FROM signups WHERE person_id IS NOT NULL AND event_id IS NOT NULL
),
visit_log AS (SELECT DISTINCT * FROM guest_visit),
slots AS (
    SELECT building_id, lower(rtrim(room_no, ' ')) AS room, s.seconds AS opens, e.seconds AS closes,
           coalesce(max(occupancy), 0) AS places
    FROM recreation_room JOIN readable_times s ON start_time = s.text JOIN readable_times e ON end_time = e.text
    WHERE building_id IS NOT NULL AND room_no IS NOT NULL
    GROUP BY ALL
),
current_spaces AS (
    SELECT lower(rtrim(parking_id, ' ')) AS parking_key, apartment_no, parking_type, assigned_at
    FROM parking WHERE parking_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY parking_key
        ORDER BY assigned_at DESC NULLS LAST, apartment_no DESC NULLS LAST, parking_type DESC NULLS LAST
    ) = 1
)
