SELECT parking_key,
       CASE WHEN parking_key IS NULL THEN 'null_key' WHEN stored_rows > 0 THEN 'already_stored'
            WHEN batch_rows > 1 THEN 'repeated_in_batch' END AS rule,
       batch_rows, stored_rows
FROM (
    SELECT lower(rtrim(parking_id, ' ')) AS parking_key,
           count(*) FILTER (assigned_at IS NULL OR assigned_at >= DATE '2023-01-01') AS batch_rows,
           count(parking_id) FILTER (assigned_at < DATE '2023-01-01') AS stored_rows
    FROM parking GROUP BY ALL
)
WHERE batch_rows > 0 AND rule IS NOT NULL
