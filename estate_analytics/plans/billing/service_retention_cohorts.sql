WITH active AS (
    SELECT kind, cohort_month, CAST(date_diff('month', cohort_month, bill_month) AS INT) AS months_since,
           count(DISTINCT apartment_no) AS active_apartments
    FROM (
        SELECT *, min(bill_month) OVER (PARTITION BY apartment_no, kind) AS cohort_month
        FROM charges WHERE bill_date IS NOT NULL AND apartment_no IS NOT NULL AND kind IS NOT NULL
    )
    GROUP BY ALL
)
SELECT a.*, z.active_apartments AS cohort_size, a.active_apartments / z.active_apartments AS retention
FROM active a JOIN active z ON a.kind = z.kind AND a.cohort_month = z.cohort_month AND z.months_since = 0
