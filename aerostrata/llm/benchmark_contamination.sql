WITH worded AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
  SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
  SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
    unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
  FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
  SELECT d.id, b.id::varchar AS item_id, unnest(range(d.place, d.place + d.width)) AS place
  FROM runs d JOIN runs b USING (run) WHERE b.is_item AND NOT d.is_item
), totals AS (
  SELECT id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
  FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
)
SELECT id AS doc_id, n_words, n_hit, n_items, items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM totals
