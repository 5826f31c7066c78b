WITH judged(rule, table_name, total, bad) AS (
    SELECT 'phone', 'person', count(*), count(*) FILTER (NOT phone_ok) FROM persons
    UNION ALL
    SELECT 'contract', 'monthly_bill', count(*), count(*) FILTER ((contract_end > DATE '2024-01-01') IS NOT TRUE)
    FROM charges
)
SELECT rule, step, table_name, bad > 0 AND step IN (1, 4) AS refused, bad = 0 OR step >= 3 AS in_force,
       if(step = 1, total, total - bad) AS rows_stored, if(step = 1, bad, 0) AS rows_failing,
       if(step = 1, 0, bad) AS rows_quarantined
FROM judged, (VALUES (1), (2), (3), (4)) steps(step)
