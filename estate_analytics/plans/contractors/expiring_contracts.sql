SELECT k.contractor_id, k.contract_end, CAST(k.contract_end - DATE '2024-01-01' AS INT) AS days_left,
       (SELECT count(*) FROM services s WHERE s.contractor_id = k.contractor_id) AS services,
       count(DISTINCT apartment_no) AS apartments, CAST(coalesce(sum(price), 0) AS DECIMAL(29, 4)) AS amount_last_year
FROM contractor k
LEFT JOIN (FROM charges WHERE year(bill_date) = 2023 AND apartment_no IS NOT NULL) c
    ON k.contractor_id = c.contractor_id
WHERE k.contract_end - DATE '2024-01-01' BETWEEN 1 AND 90
GROUP BY k.contractor_id, k.contract_end
