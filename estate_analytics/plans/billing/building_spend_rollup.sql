SELECT CASE grouping(building_id, bill_year, bill_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'building' ELSE 'total' END AS level,
       building_id, bill_year, bill_month, count(*) AS bills, count(DISTINCT apartment_no) AS apartments,
       CAST(coalesce(sum(price), 0) AS DECIMAL(29, 4)) AS amount
FROM (
    SELECT building_id, CAST(year(bill_date) AS INT) AS bill_year, CAST(month(bill_date) AS INT) AS bill_month,
           apartment_no, price
    FROM charges WHERE bill_date IS NOT NULL AND known_building_id IS NOT NULL
)
GROUP BY ROLLUP (building_id, bill_year, bill_month)
