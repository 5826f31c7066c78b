-- Every value of every table as text, with the rules of its column.
, numbered AS (
    SELECT row_number() OVER () AS row_no, *
    FROM (
        SELECT 'building' AS table_name, to_json(t) AS content FROM building t
        UNION ALL SELECT 'apartment', to_json(t) FROM apartment t
        UNION ALL SELECT 'contractor', to_json(t) FROM contractor t
        UNION ALL SELECT 'service', to_json(t) FROM service t
        UNION ALL SELECT 'monthly_bill', to_json(t) FROM monthly_bill t
        UNION ALL SELECT 'person', to_json(t) FROM person t
        UNION ALL SELECT 'community_event', to_json(t) FROM community_event t
        UNION ALL SELECT 'event_attendee', to_json(t) FROM event_attendee t
        UNION ALL SELECT 'guest_visit', to_json(t) FROM guest_visit t
        UNION ALL SELECT 'parking', to_json(t) FROM parking t
        UNION ALL SELECT 'staff', to_json(t) FROM staff t
        UNION ALL SELECT 'recreation_room', to_json(t) FROM recreation_room t
    )
),
cells AS MATERIALIZED (
    SELECT table_name, row_no, column_name, json_extract_string(content, first_column) AS row_key,
           json_extract_string(content, column_name) AS text,
           lower(rtrim(text, ' ')) AS text_key,
           column_name = first_column OR table_name = 'event_attendee' AS in_key,
           column_name NOT IN ('tenant_count', 'contract_end', 'phone', 'visited_at', 'assigned_at') AS required,
           CASE WHEN column_name IN ('building_name', 'person_name', 'staff_name') THEN 255
                WHEN column_name IN ('contractor_id', 'location', 'activity_name') THEN 60
                WHEN column_name IN ('service_name', 'event_name', 'designation') THEN 40
                WHEN column_name IN ('apartment_no', 'service_id', 'event_id', 'parking_id', 'room_no', 'activity_id')
                    THEN 20
                WHEN column_name = 'phone' THEN 12
                WHEN column_name = 'ssn' THEN 11 END AS max_length,
           nullif(CASE column_name WHEN 'building_id' THEN 'building' WHEN 'apartment_no' THEN 'apartment'
                WHEN 'contractor_id' THEN 'contractor' WHEN 'service_id' THEN 'service'
                WHEN 'person_id' THEN 'person' WHEN 'organizer_id' THEN 'person'
                WHEN 'event_id' THEN 'community_event' END, table_name) AS parent
    FROM (SELECT *, json_keys(content)[1] AS first_column, unnest(json_keys(content)) AS column_name FROM numbered)
),
links AS (
    SELECT c.*, p.text AS parent_key
    FROM cells c
    LEFT JOIN (SELECT * FROM cells WHERE in_key) p ON c.parent = p.table_name AND c.text_key = p.text_key
    WHERE c.parent IS NOT NULL AND c.text IS NOT NULL
),
conversions AS (
    SELECT c.*, d.event_day AS date_value, t.seconds AS seconds_value,
           CASE WHEN column_name = 'parking_type' AND lower(c.text) IN ('0', '1', 'false', 'true')
                THEN lower(c.text) IN ('1', 'true') END AS bit_value,
           c.text IS NOT NULL AND date_value IS NULL AND seconds_value IS NULL AND bit_value IS NULL AS failed
    FROM (SELECT * FROM cells WHERE column_name IN ('event_date', 'parking_type') OR column_name LIKE '%_time') c
    LEFT JOIN (SELECT DISTINCT event_date, event_day FROM typed_events) d
        ON if(column_name = 'event_date', c.text, NULL) = d.event_date
    LEFT JOIN readable_times t ON if(column_name LIKE '%_time', c.text, NULL) = t.text
)
