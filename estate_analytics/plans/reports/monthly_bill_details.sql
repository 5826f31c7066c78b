SELECT receipt_no, bill_date, cost, apartment_no,
       CAST(sum(price) OVER (PARTITION BY apartment_no) AS DECIMAL(29, 4)) AS total_so_far,
       service_id, service_name, contractor_id, contract_end
FROM charges WHERE apartment_no IS NOT NULL
QUALIFY contractor_id IS NOT NULL
