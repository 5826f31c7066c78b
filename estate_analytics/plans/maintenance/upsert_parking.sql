SELECT parking_key, apartment_no, parking_type, assigned_at FROM current_spaces
