SELECT *, CASE WHEN tenant_count IS NULL THEN 'undeclared' WHEN residents > tenant_count THEN 'more_registered'
               ELSE 'fewer_registered' END AS finding
FROM (
    SELECT a.apartment_no, a.tenant_count, count(DISTINCT ssn_key) + count(person_id) - count(ssn) AS residents
    FROM apartment a LEFT JOIN persons p ON a.apartment_no = p.apartment_no GROUP BY ALL
)
WHERE tenant_count IS DISTINCT FROM residents
