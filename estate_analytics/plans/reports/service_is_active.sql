SELECT service_id, contractor_id, contract_end, (contract_end > DATE '2024-01-01') IS TRUE AS is_active FROM services
