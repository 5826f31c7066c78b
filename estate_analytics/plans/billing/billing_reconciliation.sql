SELECT CAST(date_trunc('month', received_at) AS DATE) AS received_month, count(*) AS bills,
       count(*) - count(cost) AS unpriced_bills,
       CAST(sum(price) AS DECIMAL(29, 4)) AS bill_total,
       CAST(sum(if(apartment_no IS NULL, price, 0)) AS DECIMAL(29, 4)) AS no_apartment_amount,
       CAST(bill_total - no_apartment_amount AS DECIMAL(29, 4)) AS spending_total,
       CAST(sum(if(apartment_no IS NOT NULL AND contractor_id IS NULL, price, 0)) AS DECIMAL(29, 4))
           AS no_contractor_amount,
       CAST(spending_total - no_contractor_amount AS DECIMAL(29, 4)) AS details_total
FROM charges GROUP BY received_month
