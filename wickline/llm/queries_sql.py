"""Brute-force DuckDB reference queries for some of the corpus jobs. For small tables only."""

# Connected components: label each of ``nodes`` with its minimum reachable id.
# ``links`` must contain every edge in both directions.
_COMPONENTS = """
    reached(id, other) AS (
        SELECT id, id FROM nodes
        UNION SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other),
    classes AS (
        SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
        FROM reached GROUP BY id)
"""

_SHINGLES = """
    unnest(list_distinct([array_to_string(words[start:start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)])) AS shingle
"""

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha1(coalesce(html, '')) AS payload_digest
        FROM pages),
    records AS (
        SELECT *, IF(payload_bytes >= 1000,
            nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
        IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM records
"""

EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
    usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x != 0]) > 0),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b
        FROM usable x JOIN usable y ON x.label = y.label AND len(x.vector) = len(y.vector)
        WHERE a != b AND list_cosine_similarity(x.vector, y.vector) >= 0.98),
    {_COMPONENTS}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE nodes AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (SELECT id, {_SHINGLES} FROM nodes),
    sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
    links AS (
        SELECT x.id AS a, y.id AS b FROM sized x JOIN sized y USING (shingle) WHERE a != b
        GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))),
    {_COMPONENTS}
    SELECT id AS doc_id, (SELECT count(*) FROM shingles s WHERE s.id = classes.id) AS n_shingles,
        component_id, n_links
    FROM classes
"""

_WORDS = r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words"

BENCHMARK_LEAKS = f"""
    WITH docs AS (SELECT doc_id, {_SHINGLES} FROM (SELECT doc_id, {_WORDS} FROM documents)),
    items AS (
        SELECT item_id, text, {_SHINGLES}
        FROM (SELECT DISTINCT item_id, text, {_WORDS} FROM benchmark)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY item_id, text) AS size FROM items),
    contained AS (
        SELECT doc_id, item_id, count(*) / size AS containment FROM docs JOIN sized USING (shingle)
        GROUP BY doc_id, item_id, text, size HAVING 100 * count(*) >= 75 * size)
    SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
        first(item_id ORDER BY containment DESC, item_id NULLS FIRST) AS item_id,
        max(containment) AS containment
    FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id
"""
