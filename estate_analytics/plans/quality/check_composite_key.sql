SELECT person_id, event_key, if(person_id IS NULL OR event_key IS NULL, 'null_key', 'repeated_key') AS rule, row_count
FROM (
    SELECT person_id, lower(rtrim(event_id, ' ')) AS event_key, count(*) AS row_count FROM event_attendee GROUP BY ALL
)
WHERE rule = 'null_key' OR row_count > 1
