WITH standing AS (
    SELECT apartment_no, service_id, cost, min(receipt_no) FILTER (bill_month = '2023-12-01') AS previous_receipt,
           CASE WHEN bool_or(bill_month = '2024-01-01') THEN 'already_billed'
                WHEN max(contract_end) > DATE '2024-01-01' THEN 'billed'
                ELSE 'inactive_contract' END AS status
    FROM charges WHERE apartment_no IS NOT NULL AND service_id IS NOT NULL
    GROUP BY apartment_no, service_id, cost
    HAVING bool_or(bill_month = '2023-11-01') AND bool_or(bill_month = '2023-12-01')
)
SELECT apartment_no, service_id, status,
       (SELECT max(receipt_no) FROM monthly_bill) + row_number() OVER (ORDER BY previous_receipt) AS receipt_no,
       DATE '2024-01-01' AS bill_date, cost AS amount
FROM standing WHERE status = 'billed'
UNION ALL
SELECT apartment_no, service_id, status, NULL, NULL, NULL FROM standing WHERE status <> 'billed'
