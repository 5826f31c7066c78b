WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY apartment_no) AS size
    FROM (SELECT DISTINCT apartment_no, service_id FROM charges)
    WHERE apartment_no IS NOT NULL AND service_id IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.apartment_no AS apartment_a, b.apartment_no AS apartment_b, count(*) AS shared_services,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM used a JOIN used b ON a.service_id = b.service_id AND a.apartment_no < b.apartment_no
GROUP BY a.apartment_no, b.apartment_no, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
