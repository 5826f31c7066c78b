WITH row_keys AS (
    SELECT table_name, row_no, list(text_key ORDER BY column_name) AS whole_key, bool_or(text IS NULL) AS incomplete
    FROM cells WHERE in_key GROUP BY ALL
),
failures AS (
    SELECT table_name, 'required' AS rule, row_no FROM cells WHERE required AND text IS NULL
    UNION SELECT table_name, 'length', row_no FROM cells WHERE length(rtrim(text, ' ')) > max_length
    UNION SELECT table_name, 'format', row_no FROM conversions WHERE failed
    UNION SELECT table_name, 'parent', row_no FROM links WHERE parent_key IS NULL
    UNION SELECT table_name, 'key', row_no FROM row_keys
          QUALIFY count(*) OVER (PARTITION BY table_name, whole_key) > 1 OR incomplete
    UNION SELECT 'person', 'phone', person_id FROM persons WHERE NOT phone_ok
    UNION SELECT 'person', 'ssn', person_id FROM persons QUALIFY count(ssn) OVER (PARTITION BY ssn_key) > 1
    UNION SELECT 'monthly_bill', 'contract', receipt_no FROM charges
          WHERE (contract_end > DATE '2024-01-01') IS NOT TRUE
),
declared AS (
    SELECT table_name, unnest(['required', 'length', 'format', 'key', 'parent']) AS rule
    FROM unnest(['building', 'apartment', 'contractor', 'service', 'monthly_bill', 'person', 'community_event',
                 'event_attendee', 'guest_visit', 'parking', 'staff', 'recreation_room']) names(table_name)
    UNION ALL VALUES ('person', 'phone'), ('person', 'ssn'), ('monthly_bill', 'contract')
)
SELECT table_name, rule, coalesce(checked, 0) AS rows_checked, coalesce(failing, 0) AS rows_failing,
       failing IS NULL AS can_add
FROM declared
LEFT JOIN (SELECT table_name, count(*) AS checked FROM row_keys GROUP BY ALL) USING (table_name)
LEFT JOIN (SELECT table_name, rule, count(*) AS failing FROM failures GROUP BY ALL) USING (table_name, rule)
