WITH RECURSIVE origin AS (
    SELECT event_id FROM attendance WHERE event_day < DATE '2022-01-01'
    GROUP BY event_id ORDER BY count(*) DESC, event_id LIMIT 1
),
exposed AS (
    SELECT event_id FROM origin
    UNION
    SELECT later.event_id
    FROM exposed JOIN attendance earlier USING (event_id)
    JOIN attendance later ON earlier.person_id = later.person_id AND earlier.event_day < later.event_day
)
SELECT person_id, min(event_day) AS exposed_on, bool_or(event_id IN (FROM origin)) AS at_source
FROM attendance JOIN exposed USING (event_id)
GROUP BY person_id
