SELECT row_number() OVER (ORDER BY building_id, designation, staff_name) AS staff_id,
       designation, staff_name, building_id
FROM staff SEMI JOIN building USING (building_id)
WHERE length(rtrim(designation, ' ')) <= 40 AND length(rtrim(staff_name, ' ')) <= 255
