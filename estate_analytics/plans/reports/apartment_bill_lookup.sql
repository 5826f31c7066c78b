SELECT receipt_no, bill_date, given_service_id AS service_id, cost,
       CAST(sum(price) OVER () AS DECIMAL(29, 4)) AS apartment_total
FROM charges WHERE apartment_key = 'h1-01a'
