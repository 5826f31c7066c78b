SELECT s.service_id, s.cost, r.service_id AS replacement_id, r.cost AS replacement_cost
FROM services s
LEFT JOIN services r ON s.kind = r.kind AND r.contract_end > DATE '2024-01-01' AND s.cost - r.cost IS NOT NULL
WHERE (s.contract_end > DATE '2024-01-01') IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY s.service_id ORDER BY abs(s.cost - r.cost), r.cost, r.service_id) = 1
