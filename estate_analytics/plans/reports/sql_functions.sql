SELECT function_name, argument, CAST(result AS DECIMAL(29, 4)) AS result
FROM (
    SELECT 'service_cost' AS function_name, given_service_id AS argument, cost AS result FROM charges
    UNION
    SELECT 'service_is_active', given_service_id, CASE WHEN contract_end > DATE '2024-01-01' THEN 1 ELSE 0 END
    FROM charges
    UNION
    SELECT 'apartment_cost', p.apartment_no,
           (SELECT coalesce(sum(price), 0) FROM charges WHERE apartment_key = lower(rtrim(p.apartment_no, ' ')))
    FROM person p
    UNION
    SELECT 'phone_is_valid', phone, CAST(phone_ok AS INT) FROM persons
)
WHERE argument IS NOT NULL
