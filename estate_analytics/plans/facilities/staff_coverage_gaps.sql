WITH roles AS (
    SELECT lower(rtrim(designation, ' ')) AS role_name, list(DISTINCT building_id) AS staffed
    FROM staff SEMI JOIN building USING (building_id) WHERE designation IS NOT NULL
    GROUP BY role_name
    HAVING 4 * count(DISTINCT building_id) >= (SELECT count(*) FROM building)
)
SELECT building_id, role_name, apartments, len(staffed) AS buildings_with_role
FROM (SELECT building_id, count(*) AS apartments FROM apartment JOIN building USING (building_id) GROUP BY ALL)
JOIN roles ON NOT list_contains(staffed, building_id)
