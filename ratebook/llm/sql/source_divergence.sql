WITH texts AS (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
), occurrences AS (
    SELECT number, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term,
        1 + 1000000000 * (count(*)::HUGEINT + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM occurrences GROUP BY lang, term HAVING count(DISTINCT number) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, q, coalesce(uses, 0) AS count,
        1 + 1000000000 * (count::HUGEINT + 2) // sum(count + 2) OVER (PARTITION BY lang, source)
            AS p
    FROM sources JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM occurrences GROUP BY ALL)
        USING (lang, source, term)
), scored AS (
    SELECT own.lang, own.source, 'pair' AS part, peer.source AS item,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM sources own JOIN sources peer ON own.lang = peer.lang AND own.source <> peer.source
    LEFT JOIN shares a ON a.lang = own.lang AND a.source = own.source
    LEFT JOIN shares b ON b.lang = peer.lang AND b.source = peer.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM scored QUALIFY part = 'pair' OR rank <= 10
