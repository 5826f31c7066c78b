WITH batches AS (
    SELECT batch_id, count(*) AS bills,
           count(*) - count(*) FILTER (
               bill_date IS NOT NULL AND apartment_no IS NOT NULL AND contract_end > CAST(received_at AS DATE)
               AND length(rtrim(given_apartment_no, ' ')) <= 20 AND length(rtrim(given_service_id, ' ')) <= 20
           ) AS bad_bills
    FROM charges GROUP BY batch_id
),
reached AS (
    SELECT batch_id, CAST(sum(bills) OVER (ORDER BY batch_id) AS BIGINT) AS last_no FROM batches WHERE bad_bills = 0
)
SELECT batch_id, bills, bad_bills, bad_bills = 0 AS accepted, last_no - bills + 1 AS first_no, last_no
FROM batches LEFT JOIN reached USING (batch_id)
