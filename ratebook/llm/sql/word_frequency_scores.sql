-- The view `training` holds the documents that the model learns from.
WITH tokens AS (
    SELECT side, doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM (
        SELECT 'scored' AS side, doc_id, text FROM documents
        UNION ALL SELECT 'training', doc_id, text FROM training
    )
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE side = 'training' GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
    sum(log10(
        (coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts)
    )) AS base_score
FROM tokens LEFT JOIN counts USING (token)
WHERE side = 'scored'
GROUP BY doc_id
