SELECT service_id, service_name, given_contractor_id AS contractor_id,
       CAST(sum(cost) AS DECIMAL(29, 4)) AS total_amount, count(*) AS times_used,
       rank() OVER (ORDER BY sum(cost) DESC NULLS LAST) AS spend_rank
FROM charges WHERE apartment_no IS NOT NULL AND service_id IS NOT NULL
GROUP BY service_id, service_name, given_contractor_id
