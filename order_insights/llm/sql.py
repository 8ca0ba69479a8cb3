"""Brute-force DuckDB reference queries that give the expected test results for three plans."""

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents
), listed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM listed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, place) AS turn
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), gapped AS (
    -- Lines within one edit are equal on both sides of a gap of one character or none.
    SELECT doc_id, place, turn,
        hash(left(line, cut) || chr(10) || substr(line, cut + gap + 1)) AS sides
    FROM (SELECT *, unnest(range(length(line) + 1)) AS cut FROM filled), (VALUES (0), (1)) gaps(gap)
), removed AS (
    SELECT DISTINCT doc_id, place, true AS gone
    FROM gapped QUALIFY turn > min(turn) OVER (PARTITION BY sides)
), rebuilt AS (
    SELECT doc_id, count(gone) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (
    SELECT doc_id, coalesce({_WORDS}, []) AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item, n, array_to_string(words[place : place + n - 1], ' ') AS phrase
    FROM (
        SELECT *, least(len(words), 13) AS n,
            unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS place
        FROM items WHERE len(words) > 0
    )
), next_words AS (
    SELECT doc_id, place, list(word) OVER ahead AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), phrases AS (
    SELECT doc_id, place, n, array_to_string(words[1:n], ' ') AS phrase
    FROM next_words, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + n)) AS word
    FROM phrases JOIN windows USING (n, phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
