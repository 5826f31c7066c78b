SELECT *, rank() OVER (PARTITION BY quarter_start ORDER BY amount DESC) AS amount_rank
FROM (
    SELECT contractor_id, CAST(date_trunc('quarter', bill_date) AS DATE) AS quarter_start, count(*) AS bills,
           count(DISTINCT service_id) AS services, CAST(sum(price) AS DECIMAL(29, 4)) AS amount,
           CAST(sum(if(bill_date < contract_end, 0, price)) AS DECIMAL(29, 4)) AS uncovered_amount
    FROM charges WHERE bill_date IS NOT NULL AND contractor_id IS NOT NULL GROUP BY ALL
)
