WITH histories AS (
    SELECT apartment_no, service_id, cost, list(DISTINCT bill_month) AS billed
    FROM charges WHERE bill_date IS NOT NULL AND apartment_no IS NOT NULL AND service_id IS NOT NULL GROUP BY ALL
)
SELECT apartment_no, service_id, missed_month, cost AS amount
FROM (SELECT *, CAST(unnest(billed) + INTERVAL 1 MONTH AS DATE) AS missed_month FROM histories)
WHERE NOT list_contains(billed, missed_month)
  AND list_contains(billed, CAST(missed_month - INTERVAL 2 MONTH AS DATE))
  AND list_contains(billed, CAST(missed_month + INTERVAL 1 MONTH AS DATE))
