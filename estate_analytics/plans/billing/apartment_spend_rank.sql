SELECT *, rank() OVER (ORDER BY service_total DESC) AS spend_rank,
       if(building_id IS NULL, NULL, rank() OVER (PARTITION BY building_id ORDER BY service_total DESC))
           AS building_rank,
       sum(service_total) OVER (ORDER BY service_total DESC) / nullif(sum(service_total) OVER (), 0) AS cumulative_share
FROM (
    SELECT a.apartment_no, a.building_id, CAST(coalesce(sum(price), 0) AS DECIMAL(29, 4)) AS service_total
    FROM apartment a LEFT JOIN charges c ON a.apartment_no = c.apartment_no GROUP BY ALL
)
