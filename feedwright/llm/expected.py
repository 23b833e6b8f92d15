"""DuckDB reference queries that tests compare with the corpus query results, where plain SQL can express them."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark WHERE item_id IS NOT NULL
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), numbered AS (
    SELECT is_item, id, hash(words) AS version, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), stretches AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id, version ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM (SELECT DISTINCT * FROM numbered)
), windows AS (
    SELECT id AS item_id, onward FROM stretches WHERE is_item AND len(onward) = least(n_words, 10)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS place
    FROM (SELECT id, place, width, onward[1:width] AS onward
          FROM stretches, (SELECT DISTINCT len(onward) AS width FROM windows)
          WHERE NOT is_item AND len(onward) >= width)
    JOIN windows USING (onward)
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE IF(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.93
), reached(vec_id, partner) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.partner FROM reached JOIN links ON links.vec_id = reached.partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(partner) AS component_id, min(partner) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
