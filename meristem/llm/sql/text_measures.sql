WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
runs AS (
    SELECT doc_id, place, array_to_string(words[place:place + 4], ' ') AS run
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS place FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
repeated_words AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM runs)
    GROUP BY doc_id
),
repeated_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(repeated_lines.n, 0) AS n_dup_lines,
    coalesce(repeated_words.n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts
LEFT JOIN repeated_words USING (doc_id)
LEFT JOIN repeated_lines USING (doc_id)
