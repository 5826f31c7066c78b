SELECT table_name, row_key, column_name, text AS raw_text, date_value, seconds_value, bit_value, failed
FROM conversions
