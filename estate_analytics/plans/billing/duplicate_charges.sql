SELECT receipt_no, first_value(receipt_no) OVER charge AS original_receipt_no,
       batch_id = first_value(batch_id) OVER charge AS same_batch, cost AS amount
FROM charges WHERE apartment_key IS NOT NULL AND service_key IS NOT NULL AND bill_date IS NOT NULL
WINDOW charge AS (PARTITION BY apartment_key, service_key, bill_date ORDER BY receipt_no)
QUALIFY receipt_no > original_receipt_no
