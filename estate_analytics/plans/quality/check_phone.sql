SELECT person_id, phone, if(phone IS NULL, 'missing', 'malformed') AS reason FROM persons WHERE NOT phone_ok
