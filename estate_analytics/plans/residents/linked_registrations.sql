WITH RECURSIVE edges AS (
    SELECT a.person_id AS here, b.person_id AS there FROM persons a JOIN persons b USING (ssn_key)
    WHERE ssn_key NOT IN ('', '000-00-0000')
    UNION
    SELECT a.person_id, b.person_id FROM persons a JOIN persons b USING (phone)
    WHERE a.phone_ok AND phone <> '999-000-0000'
),
reachable AS (
    SELECT person_id, person_id AS other FROM person
    UNION
    SELECT person_id, there FROM reachable JOIN edges ON other = here
)
SELECT person_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY person_id
