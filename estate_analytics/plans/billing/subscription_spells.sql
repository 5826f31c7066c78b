SELECT apartment_no, service_id, min(bill_month) AS first_month, max(bill_month) AS last_month,
       CAST(count(DISTINCT bill_month) AS INT) AS months, count(*) AS bills,
       CAST(sum(price) AS DECIMAL(29, 4)) AS amount
FROM (
    SELECT *, year(bill_month) * 12 + month(bill_month)
              - dense_rank() OVER (PARTITION BY apartment_no, service_id ORDER BY bill_month) AS run
    FROM charges WHERE bill_date IS NOT NULL AND apartment_no IS NOT NULL AND service_id IS NOT NULL
)
GROUP BY apartment_no, service_id, run
HAVING count(DISTINCT bill_month) >= 2
