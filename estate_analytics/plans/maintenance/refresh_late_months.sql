SELECT service_id, bill_month, count(*) AS bills, CAST(sum(price) AS DECIMAL(29, 4)) AS amount,
       CASE WHEN max(received_at) < DATE '2023-12-01' THEN 'kept'
            WHEN min(received_at) >= DATE '2023-12-01' THEN 'inserted' ELSE 'updated' END AS merge_action
FROM charges WHERE bill_date IS NOT NULL AND service_id IS NOT NULL
GROUP BY service_id, bill_month
