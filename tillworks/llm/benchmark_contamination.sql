WITH split AS (
    SELECT side, id,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'doc' AS side, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
),
placed AS (SELECT side, id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
passages AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead || ' ' AS passage FROM placed
    WINDOW ahead AS (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + i.size)) AS place
    FROM passages d JOIN passages i ON d.word = i.word AND starts_with(d.passage, i.passage)
    WHERE d.side = 'doc' AND i.side = 'item' AND (i.size = 13 OR i.place = 1)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE side = 'doc') LEFT JOIN hits USING (id) GROUP BY id, n_words
