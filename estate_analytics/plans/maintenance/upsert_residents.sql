SELECT first_person_id, last_person_id, registrations, person_name, phone, apartment_no
FROM (
    SELECT min(person_id) AS first_person_id, max(person_id) AS last_person_id, count(*) AS registrations
    FROM persons WHERE ssn IS NOT NULL AND apartment_no IS NOT NULL AND phone_ok
    GROUP BY ssn_key
)
JOIN persons ON person_id = last_person_id
