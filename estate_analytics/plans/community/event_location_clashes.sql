SELECT a.event_id AS event_a, b.event_id AS event_b, lower(rtrim(a.location, ' ')) AS location_key,
       a.starts_at AS start_a, CAST(date_diff('second', a.starts_at, b.starts_at) AS INT) AS seconds_apart
FROM typed_events a JOIN typed_events b ON lower(rtrim(a.location, ' ')) = lower(rtrim(b.location, ' '))
WHERE (a.starts_at < b.starts_at OR a.starts_at = b.starts_at AND a.event_id < b.event_id)
  AND date_diff('second', a.starts_at, b.starts_at) < 3600
