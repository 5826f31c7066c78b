SELECT building_id, service_id, count(*) AS bills, CAST(sum(cost) AS DECIMAL(29, 4)) AS amount,
       rank() OVER (PARTITION BY building_id ORDER BY sum(cost) DESC) AS spend_rank,
       sum(cost) / nullif(sum(sum(cost)) OVER (PARTITION BY building_id), 0) AS share
FROM charges WHERE known_building_id IS NOT NULL AND cost IS NOT NULL
GROUP BY building_id, service_id
QUALIFY spend_rank <= 3
