SELECT a.*, CAST(coalesce(sum(price), 0) AS DECIMAL(29, 4)) AS service_total
FROM good_apartments a LEFT JOIN good_bills b ON a.apartment_no = b.apartment_no
GROUP BY ALL
