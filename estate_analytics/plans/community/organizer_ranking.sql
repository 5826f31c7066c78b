WITH audiences AS (
    SELECT organizer_id, sum(times) AS came, count(*) AS people, count(*) FILTER (times > 1) AS regulars
    FROM (SELECT organizer_id, person_id, count(*) AS times FROM attendance GROUP BY ALL)
    WHERE person_id <> organizer_id
    GROUP BY organizer_id
)
SELECT organizer_id, person_name AS organizer_name, held AS events, CAST(coalesce(came, 0) AS BIGINT) AS attendances,
       coalesce(people, 0) AS audience, coalesce(regulars, 0) AS returning_attendees,
       rank() OVER (ORDER BY coalesce(people, 0) DESC) AS audience_rank
FROM (SELECT organizer_id, count(*) AS held FROM community_event GROUP BY ALL)
JOIN person ON organizer_id = person_id
LEFT JOIN audiences USING (organizer_id)
