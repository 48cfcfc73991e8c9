"""DuckDB SQL equivalents of the exact reports in ``queries``. Each document must have a unique, non-null ID."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"[^\x20\x09-\x0D]+"
_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _ngrams_sql(table: str, key: str, text: str, pattern: str, length: int) -> str:
    """Build SQL returning one row per word: its 1-based ``pos`` and the n-gram (``run``) that starts there.

    Words are matches of ``pattern``, and each n-gram has up to ``length`` words.
    """
    return f"""
    WITH texts AS (
        SELECT row_number() OVER () AS row_no, {key}, regexp_extract_all({text}, '{pattern}') AS words FROM {table})
    SELECT *, list(word) OVER ahead AS run
    FROM (SELECT row_no, {key}, generate_subscripts(words, 1) AS pos, unnest(words) AS word FROM texts)
    WINDOW ahead AS (PARTITION BY row_no ORDER BY pos ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)"""


REPEATED_PASSAGES = f"""
WITH runs AS ({_ngrams_sql("documents", "doc_id", _TEXT, _WORD, 35)}),
windows AS (SELECT doc_id, pos, word, if(len(run) = 35, array_to_string(run, ' '), NULL) AS passage FROM runs),
judged AS (SELECT doc_id, pos, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY pos ROWS 34 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

EXACT_COPIES = rf"""
WITH texts AS (
    SELECT doc_id, length({_TEXT}) AS n_chars, regexp_replace({_TEXT}, '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM texts"""

CONTAMINATION = f"""
WITH runs AS ({_ngrams_sql("documents", "doc_id", _LOWERCASE_TEXT, _TERM, 13)}),
windows AS (
    SELECT DISTINCT coalesce(item_id::VARCHAR, '') AS item, len(run) AS size, array_to_string(run, ' ') AS passage
    FROM ({_ngrams_sql("benchmark", "item_id", _LOWERCASE_TEXT, _TERM, 13)}) WHERE len(run) = 13 OR pos = 1),
sized AS (SELECT doc_id, pos, run, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM runs),
hits AS (
    SELECT doc_id, item, unnest(range(pos, pos + size)) AS hit
    FROM (SELECT *, array_to_string(run[:size], ' ') AS passage FROM sized) JOIN windows USING (size, passage)),
lengths AS (
    SELECT doc_id, count(word) AS n_words
    FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id) GROUP BY doc_id)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM lengths LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

NEAR_COPIES = f"""
WITH RECURSIVE sets AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_ngrams_sql("documents", "doc_id", _LOWERCASE_TEXT, _WORD, 4)}) WHERE len(run) = 4 OR pos = 1),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT doc_id FROM documents) LEFT JOIN sets USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM sets a JOIN sets b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
