WITH counted AS (SELECT *, count(*) OVER (PARTITION BY person_id) AS attended FROM attendance)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_events,
       count(*) / (a.attended + b.attended - count(*)) AS overlap
FROM counted a JOIN counted b ON a.event_id = b.event_id AND a.person_id < b.person_id
GROUP BY a.person_id, b.person_id, a.attended, b.attended
HAVING count(*) >= 3
