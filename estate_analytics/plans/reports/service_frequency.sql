SELECT service_id, service_name, given_contractor_id AS contractor_id, count(*) AS times_used,
       rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM charges WHERE service_id IS NOT NULL
GROUP BY service_id, service_name, given_contractor_id
