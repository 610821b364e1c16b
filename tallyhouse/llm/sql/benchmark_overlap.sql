WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT item_id, width, unnest(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' ')
    )) AS passage
    FROM (SELECT *, least(len(words), 10) AS width FROM worded WHERE NOT is_document)
    WHERE width > 0
), document_windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS first_word, unnest(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' ')
    )) AS passage
    FROM worded, (SELECT DISTINCT width FROM item_windows)
    WHERE is_document
), hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(ifnull(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE is_document)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
