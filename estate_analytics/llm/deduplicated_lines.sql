WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [bare, lead(bare, 1) OVER onward, lead(bare, 2) OVER onward] AS passage
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines)
    WHERE bare <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last_line IS NOT NULL
),
covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS removed
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_line) > 1)
)
SELECT doc_id,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), ''), NULL)
           AS text,
       count(removed) AS n_lines_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id
