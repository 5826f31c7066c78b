SELECT a.*, CAST(coalesce(sum(price), 0) AS DECIMAL(29, 4)) AS service_total
FROM apartment a LEFT JOIN charges c ON a.apartment_no = c.apartment_no
GROUP BY ALL
