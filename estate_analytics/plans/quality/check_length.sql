SELECT table_name, row_key, column_name, CAST(length(rtrim(text, ' ')) AS INT) AS actual_length, max_length
FROM cells WHERE actual_length > max_length
