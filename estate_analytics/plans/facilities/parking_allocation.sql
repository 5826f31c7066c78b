WITH held AS (
    SELECT a.building_id, a.apartment_no, parking_key, lower(parking_type) AS kind,
           count(parking_key) OVER (PARTITION BY a.apartment_no) AS holdings
    FROM apartment a LEFT JOIN current_spaces s ON lower(rtrim(a.apartment_no, ' ')) = lower(rtrim(s.apartment_no, ' '))
)
SELECT building_id, count(parking_key) AS spaces,
       count(*) FILTER (kind IN ('1', 'true')) AS type_1_spaces,
       count(*) FILTER (kind IN ('0', 'false')) AS type_0_spaces,
       count(*) FILTER (holdings = 0) AS apartments_without,
       count(DISTINCT apartment_no) FILTER (holdings > 1) AS apartments_with_several
FROM building LEFT JOIN held USING (building_id)
GROUP BY building_id
