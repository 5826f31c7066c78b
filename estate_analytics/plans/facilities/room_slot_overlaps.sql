SELECT building_id, a.room AS room_a, a.opens AS start_a, a.closes AS end_a,
       b.room AS room_b, b.opens AS start_b, b.closes AS end_b,
       least(a.closes, b.closes) - greatest(a.opens, b.opens) AS overlap_seconds, a.room = b.room AS same_room
FROM slots a JOIN slots b USING (building_id)
WHERE (a.opens, a.closes, a.room) < (b.opens, b.closes, b.room) AND overlap_seconds > 0
