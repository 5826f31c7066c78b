WITH screened AS (
    SELECT *, CASE
        WHEN ssn IS NULL OR person_name IS NULL OR given_apartment_no IS NULL THEN 'missing_value'
        WHEN length(rtrim(ssn, ' ')) > 11 OR length(rtrim(person_name, ' ')) > 255
          OR length(rtrim(given_apartment_no, ' ')) > 20 THEN 'too_long'
        WHEN NOT phone_ok THEN 'bad_phone'
        WHEN apartment_no IS NULL THEN 'unknown_apartment' END AS fault
    FROM persons
),
accepted AS (
    SELECT person_id, row_number() OVER (ORDER BY person_id) AS resident_no, apartment_no,
           right(rtrim(ssn, ' '), 4) AS ssn_last4
    FROM screened WHERE person_id IN (SELECT min(person_id) FROM screened WHERE fault IS NULL GROUP BY ssn_key)
)
SELECT person_id, coalesce(fault, if(resident_no IS NULL, 'duplicate_ssn', 'stored')) AS status,
       resident_no, accepted.apartment_no, ssn_last4
FROM screened LEFT JOIN accepted USING (person_id)
