SELECT batch_id, min(batch_id) OVER (PARTITION BY content) AS original_batch_id, len(content) AS bills
FROM (
    SELECT batch_id, list_sort(list((bill_date, apartment_key, service_key))) AS content FROM charges GROUP BY batch_id
)
QUALIFY batch_id > original_batch_id
