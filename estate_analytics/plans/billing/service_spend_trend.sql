WITH calendar AS (
    SELECT kind, CAST(unnest(generate_series(min(bill_month), max(bill_month), INTERVAL 1 MONTH)) AS DATE) AS bill_month
    FROM charges WHERE kind IS NOT NULL GROUP BY kind
),
monthly AS (
    SELECT kind, bill_month, count(receipt_no) AS bills, CAST(coalesce(sum(price), 0) AS DECIMAL(29, 4)) AS amount
    FROM calendar LEFT JOIN charges USING (kind, bill_month) GROUP BY ALL
)
SELECT *,
       CAST(sum(amount) OVER (PARTITION BY kind ORDER BY bill_month ROWS 2 PRECEDING) AS DECIMAL(29, 4)) AS amount_3m,
       CAST(amount - lag(amount, 12) OVER (PARTITION BY kind ORDER BY bill_month) AS DECIMAL(29, 4)) AS year_change
FROM monthly
