WITH counted AS (
    SELECT (SELECT count(*) FROM contractor) AS contractor_rows, (SELECT count(*) FROM service) AS service_rows,
           (SELECT count(contractor_id) FROM services) AS with_contractor, count(*) AS bill_rows,
           count(service_id) AS billed
    FROM charges
),
sizes AS (
    SELECT *, if(billed > 0, service_rows, 0) AS services_left, if(billed > 0, with_contractor, 0) AS contracted
    FROM counted
),
attempts(step, table_name, blocking_rows, rows_before) AS (
    SELECT 1, 'service', billed, service_rows FROM sizes
    UNION ALL SELECT 2, 'contractor', contracted, contractor_rows FROM sizes
    UNION ALL SELECT 3, 'monthly_bill', 0, bill_rows FROM sizes
    UNION ALL SELECT 4, 'service', 0, services_left FROM sizes
    UNION ALL SELECT 5, 'contractor', 0, if(contracted > 0, contractor_rows, 0) FROM sizes
)
SELECT step, table_name, blocking_rows, blocking_rows > 0 AS refused,
       if(refused, 0, rows_before) AS rows_deleted, if(refused, rows_before, 0) AS rows_left
FROM attempts
