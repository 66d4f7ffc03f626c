"""DuckDB SQL reference implementations of the exact corpus queries, for validating the Spark plans.

They compare words as strings and evaluate every pair, so they are independent of the hashing and
pruning in the Spark operators. They are only suitable for small tables.
"""

QUALITY_LEDGER_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id, body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), phrases AS (
    SELECT entry, unnest(range(1, len(words) - 1)) AS place,
        unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, len(words) - 1)]) AS phrase
    FROM texts
), repeats AS (
    SELECT entry, count(DISTINCT place + step) AS covered
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY entry, phrase) > 1), range(3) AS t(step)
    GROUP BY entry
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len([w FOR w IN words IF regexp_matches(w, '\pL')]) AS lettered,
        len([w FOR w IN words
            IF regexp_matches(w, '\p{Lu}') AND NOT regexp_matches(w, '[\p{Ll}\p{Lt}]')]) AS capital
    FROM texts LEFT JOIN repeats USING (entry)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::INT
        + 4 * (100 * n_symbols > 10 * n_words)::INT
        + 8 * (word_chars < 3 * n_words)::INT
        + 16 * (word_chars > 10 * n_words)::INT
        + 32 * (100 * lettered < 80 * n_words)::INT
        + 64 * (100 * capital > 50 * n_words)::INT
        + 128 * (100 * n_dup_lines > 50 * n_lines)::INT
        + 256 * (100 * n_dup_lines > 30 * n_lines)::INT
        + 512 * (n_words > 100000)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failure_bits & 3) != 0 AS base_failed, (failure_bits & 255) = 0 AS kept,
    failure_bits, 2 AS policy_version
FROM ledger
"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
), members AS MATERIALIZED (
    SELECT row_number() OVER () AS node, *, len(shingles) AS size
    FROM (
        SELECT DISTINCT doc_id, list_sort(list_distinct([
            array_to_string(words[n:n + 4], ' ')
            FOR n IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
        ])) AS shingles
        FROM texts)
), postings AS (
    SELECT node, size, unnest(shingles) AS shingle FROM members
), links AS MATERIALIZED (
    SELECT a.node, b.node AS partner
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.node != b.node
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(node, doc_id) AS (
    SELECT node, doc_id FROM members
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (node)
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.node = members.node) AS component_id,
    (SELECT count(*) FROM links WHERE links.node = members.node) AS n_links
FROM members
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id,
        regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM documents
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS item, item_id, width, list_distinct([
        array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)
    ]) AS shingles
    FROM (
        SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words,
            least(len(words), 5) AS width
        FROM benchmark)
    WHERE len(words) > 0
), held AS (
    SELECT entry, doc_id, unnest([
        array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)
    ]) AS shingle
    FROM texts, (SELECT DISTINCT width FROM items)
), wanted AS (
    SELECT item, item_id, len(shingles) AS item_shingles, unnest(shingles) AS shingle FROM items
), matches AS (
    SELECT doc_id, item_id, item_shingles, count(DISTINCT shingle) AS shared_shingles,
        shared_shingles / item_shingles AS containment
    FROM held JOIN wanted USING (shingle)
    GROUP BY entry, item, doc_id, item_id, item_shingles
)
SELECT * FROM matches
WHERE 100 * shared_shingles >= 80 * item_shingles
QUALIFY row_number() OVER (
    PARTITION BY doc_id, item_id ORDER BY containment DESC, item_shingles DESC) = 1
"""

PAGE_ARCHIVE_SQL = r"""
WITH captures AS (
    SELECT page_id, url, strlen(body) AS payload_bytes, sha1(body) AS digest,
        nullif(max(page_id) OVER (PARTITION BY body), page_id) AS refers_to
    FROM (SELECT page_id, url, coalesce(html, '') AS body FROM pages)
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digest, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) % 32]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to,
    coalesce(url, regexp_replace(md5(concat_ws(':', page_id, digest)),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', 'urn:uuid:\1-\2-3\3-8\4-\5')) AS url
FROM captures
"""
