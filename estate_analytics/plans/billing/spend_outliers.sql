WITH yearly AS (
    SELECT apartment_no, CAST(year(bill_date) AS INT) AS bill_year, building_id,
           CAST(sum(price) AS DECIMAL(29, 4)) AS amount
    FROM charges WHERE bill_date IS NOT NULL AND known_building_id IS NOT NULL GROUP BY ALL
),
quartiles AS (
    SELECT building_id, bill_year, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM yearly GROUP BY building_id, bill_year
)
SELECT yearly.*, q1, q3 FROM yearly JOIN quartiles USING (building_id, bill_year) WHERE amount > q3 + 3 * (q3 - q1)
