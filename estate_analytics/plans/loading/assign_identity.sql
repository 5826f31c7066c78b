SELECT receipt_no, insert_no, row_number() OVER (ORDER BY insert_no, bill_date NULLS LAST, receipt_no) AS identity_no
FROM (SELECT *, if(received_at < DATE '2023-01-01', 1, 2) AS insert_no FROM monthly_bill)
