SELECT 'service' AS table_name, service_id AS row_key,
       NOT EXISTS (FROM charges c WHERE c.service_id = s.service_id) AS deleted
FROM service s
UNION ALL
SELECT 'contractor', contractor_id, NOT EXISTS (FROM charges c WHERE c.contractor_id = k.contractor_id)
FROM contractor k
