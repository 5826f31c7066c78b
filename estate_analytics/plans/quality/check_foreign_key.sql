SELECT table_name, column_name, text_key AS missing_key, count(*) AS row_count
FROM links WHERE parent_key IS NULL
GROUP BY ALL
