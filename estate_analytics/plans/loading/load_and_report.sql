SELECT service_id, contractor_id, CAST(sum(cost) AS DECIMAL(29, 4)) AS total_amount, count(*) AS times_used,
       rank() OVER (ORDER BY sum(cost) DESC) AS spend_rank
FROM good_bills
GROUP BY service_id, contractor_id
