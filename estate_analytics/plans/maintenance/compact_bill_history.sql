SELECT receipt_no, bill_date, coalesce(apartment_no, given_apartment_no) AS apartment_no,
       given_service_id AS service_id, apartment_key IS NOT DISTINCT FROM 'h1-01a' AS found,
       CAST(if(found, sum(price) OVER (PARTITION BY apartment_key), NULL) AS DECIMAL(29, 4)) AS found_total
FROM charges
