SELECT table_name, column_name, text AS given_key, parent_key, count(*) AS row_count
FROM links WHERE text <> parent_key
GROUP BY ALL
