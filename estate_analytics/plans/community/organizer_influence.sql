WITH RECURSIVE edges AS (
    SELECT person_id, organizer_id, count(*) / sum(count(*)) OVER (PARTITION BY person_id) AS part
    FROM attendance WHERE person_id <> organizer_id AND organizer_id IN (SELECT person_id FROM person)
    GROUP BY person_id, organizer_id
),
scores AS (
    SELECT 0 AS step, person_id, 1 / count(*) OVER () AS score FROM person
    UNION ALL
    SELECT step + 1, s.person_id,
           0.85 * coalesce(received, 0)
           + (0.15 + 0.85 * sum(if(s.person_id IN (SELECT person_id FROM edges), 0, score)) OVER ()) / count(*) OVER ()
    FROM scores s
    LEFT JOIN (
        SELECT organizer_id, sum(score * part) AS received
        FROM scores JOIN edges USING (person_id) GROUP BY organizer_id
    ) ON s.person_id = organizer_id
    WHERE step < 20
)
SELECT person_id, score FROM scores WHERE step = 20
