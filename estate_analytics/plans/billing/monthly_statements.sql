SELECT apartment_no, bill_month, count(*) AS bills, CAST(sum(price) AS DECIMAL(29, 4)) AS amount,
       CAST(sum(sum(price)) OVER (PARTITION BY apartment_no ORDER BY bill_month) AS DECIMAL(29, 4)) AS running_total
FROM charges WHERE bill_date IS NOT NULL AND apartment_no IS NOT NULL
GROUP BY apartment_no, bill_month
