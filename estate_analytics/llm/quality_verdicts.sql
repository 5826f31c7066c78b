WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
word_windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place >= 8
),
repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(generate_series(place - 7, place))))) AS repeated
    FROM (FROM word_windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1) GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts) WHERE len(normal) > 0
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubled, count(*) FILTER (is_boilerplate) AS removed,
           sum(len(normal)) FILTER (is_boilerplate) AS lost
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal)
                  > greatest(2, least(20, 0.3 * count(DISTINCT doc_id) OVER (PARTITION BY source))) AS is_boilerplate
        FROM lines
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(doubled, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND NOT is_depleted AS kept, coalesce(removed, 0) AS n_boilerplate_lines,
       CAST(coalesce(lost, 0) AS BIGINT) AS n_boilerplate_words, is_depleted AS depleted
FROM (
    SELECT *, coalesce(len(words) - lost < greatest(10, len(words) / 4), false) AS is_depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
)
