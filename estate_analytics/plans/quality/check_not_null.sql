SELECT table_name, row_key, column_name FROM cells WHERE required AND text IS NULL
