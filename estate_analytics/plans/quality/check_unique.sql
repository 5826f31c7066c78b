SELECT person_id, min(person_id) OVER same AS first_person_id, count(*) OVER same AS holders
FROM persons WHERE ssn IS NOT NULL
WINDOW same AS (PARTITION BY ssn_key)
QUALIFY holders > 1
