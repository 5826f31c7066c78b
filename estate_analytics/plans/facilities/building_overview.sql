SELECT building_id, building_name,
       (SELECT count(*) FROM apartment x WHERE x.building_id = b.building_id) AS apartments,
       (SELECT count(*) FROM apartment x ANTI JOIN charges USING (apartment_no) WHERE x.building_id = b.building_id)
           AS unbilled_apartments,
       (SELECT count(*) FROM persons x WHERE x.building_id = b.building_id) AS residents,
       (SELECT count(*) FROM staff x WHERE x.building_id = b.building_id) AS staff_members,
       (SELECT count(DISTINCT lower(rtrim(room_no, ' '))) FROM recreation_room x WHERE x.building_id = b.building_id)
           AS rooms,
       (SELECT count(*) FROM visit_log JOIN persons x USING (person_id) WHERE x.building_id = b.building_id)
           AS guest_visits,
       (SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(29, 4)) FROM charges x WHERE x.building_id = b.building_id)
           AS service_total
FROM building b
