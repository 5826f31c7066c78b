SELECT receipt_no, bill_date, given_apartment_no AS apartment_no, given_service_id AS service_id, cost AS total_amount
FROM charges
