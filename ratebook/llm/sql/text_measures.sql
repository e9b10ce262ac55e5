WITH texts AS (
    SELECT doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
        unnest([words[start:start + 2] FOR start IN range(1, len(words) - 1)]) AS passage
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (
        SELECT doc_id, unnest(range(first, first + 3)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
