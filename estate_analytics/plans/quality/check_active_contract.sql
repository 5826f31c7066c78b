SELECT receipt_no, given_service_id AS service_id, contract_end,
       CASE WHEN c.service_id IS NULL THEN 'unknown_service' WHEN contractor_id IS NULL THEN 'unknown_contractor'
            WHEN contract_end IS NULL THEN 'no_end_date' ELSE 'ended' END AS reason
FROM charges c WHERE (contract_end > DATE '2024-01-01') IS NOT TRUE
