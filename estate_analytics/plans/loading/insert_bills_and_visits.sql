WITH offered AS (
    SELECT 'monthly_bill' AS table_name, receipt_no AS given_no, received_at < DATE '2023-01-01' AS is_history,
           coalesce(bill_date IS NOT NULL AND contract_end > DATE '2024-01-01'
                    AND length(rtrim(apartment_no, ' ')) <= 20 AND length(rtrim(service_id, ' ')) <= 20, false) AS good,
           bill_date, apartment_no, service_id
    FROM charges
    UNION ALL BY NAME
    SELECT 'guest_visit' AS table_name, visit_id AS given_no, received_at < DATE '2023-01-01' AS is_history,
           coalesce(person_id IN (SELECT person_id FROM person), false) AS good, person_id, visited_at
    FROM visit_log
),
outcomes AS (
    SELECT table_name, coalesce(max(given_no) FILTER (good AND is_history), 0) AS last_no,
           if(bool_and(good OR is_history), 1, 2) AS attempts
    FROM offered GROUP BY table_name
)
SELECT table_name,
       if(is_history, given_no, last_no + row_number() OVER (PARTITION BY table_name, is_history ORDER BY given_no))
           AS identity_no,
       if(is_history, 0, attempts) AS attempt, bill_date, apartment_no, service_id, person_id, visited_at
FROM offered JOIN outcomes USING (table_name) WHERE good
