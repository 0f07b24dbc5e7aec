-- Every window of every benchmark item, matched against every position of every document.
WITH texts AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
  SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
    unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
  FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)),
hits AS (
  SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.width)) AS place
  FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item),
totals AS (
  SELECT id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  coalesce(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
