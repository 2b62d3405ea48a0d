"""Straightforward DuckDB reference queries for the exactly reproducible corpus report columns."""

import string

_TEXT = "coalesce(text, '')"
_LOWER = f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

# DuckDB has no built-in crc32, so a UDF for strings must be registered on the connection.
WORD_BASELINE = f"""
    WITH tokens AS (
        SELECT doc_id, held_out,
            unnest(list_append(regexp_extract_all({_LOWER}, {_WORD}), ' end')) AS token
        FROM (SELECT *, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out FROM documents)),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
        sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL"""

TEXT_STATISTICS = f"""
    WITH split AS (
        SELECT doc_id, {_TEXT} AS text, regexp_extract_all({_TEXT}, {_WORD}) AS words,
            list_filter(string_split({_TEXT}, chr(10)), lambda l: regexp_matches(l, {_WORD}))
                AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
    triples AS (
        SELECT doc_id, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i)),
    repeats AS (
        SELECT doc_id, count(DISTINCT i + step) AS n
        FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
            range(3) AS steps(step)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (
        SELECT doc_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC_WORD}) AS words FROM documents),
    items AS (
        SELECT item_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC_WORD}) AS words,
            least(len(words), 13) AS width
        FROM benchmark WHERE width > 0),
    doc_windows AS (
        SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS i,
            array_to_string(words[i:i + width - 1], ' ') AS content
        FROM docs, (SELECT DISTINCT width FROM items)),
    item_windows AS (
        SELECT item_id, unnest(range(1, len(words) - width + 2)) AS j,
            array_to_string(words[j:j + width - 1], ' ') AS content
        FROM items),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n, list_sort(list_distinct(list(item))) AS ids
        FROM (
            SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + width)) AS place
            FROM doc_windows JOIN item_windows USING (content))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
        coalesce(len(ids), 0) AS n_items,
        sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, shingle
        FROM (
            SELECT doc_id, unnest(range(1, greatest(len(words) - 2, 2))) AS i,
                array_to_string(words[i:i + 3], ' ') AS shingle
            FROM (SELECT doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS words FROM documents)
            WHERE len(words) > 0)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
    reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
    SELECT doc_id, n_shingles, min(reached) AS component_id
    FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL"""
