SELECT stage, service_id, count(*) AS times_used,
       rank() OVER (PARTITION BY stage ORDER BY count(*) DESC) AS frequency_rank
FROM charges JOIN (VALUES (1), (2)) stages(stage) ON stage = 2 OR received_at < DATE '2023-01-01'
WHERE service_id IS NOT NULL
GROUP BY stage, service_id
