WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), ahead AS (
    SELECT is_item, id, n_words, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
                 unnest(range(len(words))) AS place FROM texts)
), windows AS (
    SELECT is_item, id, place, width, array_to_string(ten[:width], ' ') AS phrase
    FROM ahead JOIN widths ON width <= len(ten) AND (NOT is_item OR width = least(n_words, 10))
), hits AS (
    SELECT doc.id AS doc_id, item.id AS item_id, doc.place, doc.width,
           doc.place - item.place AS shift,
           doc.place - row_number() OVER (
               PARTITION BY doc.id, item.id, doc.place - item.place ORDER BY doc.place) AS run
    FROM windows doc JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list(DISTINCT item_id::VARCHAR) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no FROM hits)
    GROUP BY doc_id
), longest AS (
    SELECT doc_id, max(length) AS longest_match
    FROM (SELECT doc_id, count(*) + max(width) - 1 AS length FROM hits
          GROUP BY doc_id, item_id, shift, run)
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated, coalesce(longest_match, 0) AS longest_match
FROM texts LEFT JOIN covered ON id = covered.doc_id LEFT JOIN longest ON id = longest.doc_id
WHERE NOT is_item
