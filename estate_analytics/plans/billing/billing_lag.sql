SELECT bill_month, count(*) AS bills,
       list(waited ORDER BY waited)[(count(*) + 1) // 2] AS median_lag,
       list(waited ORDER BY waited)[(99 * count(*) + 99) // 100] AS p99_lag,
       max(waited) AS max_lag, count(*) FILTER (late) AS late_bills,
       CAST(sum(if(late, price, 0)) AS DECIMAL(29, 4)) AS late_amount
FROM (
    SELECT *, CAST(CAST(received_at AS DATE) - bill_date AS INT) AS waited,
           date_trunc('month', received_at) > bill_month AS late
    FROM charges WHERE bill_date IS NOT NULL
)
GROUP BY bill_month
