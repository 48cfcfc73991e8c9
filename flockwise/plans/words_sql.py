"""DuckDB reference queries for the exact plans in ``words``."""

# Tokenize the "line" column. An empty line yields one empty token; a line of only spaces yields none.
TOKENS = "CASE WHEN regexp_full_match(line, ' +') THEN [] ELSE string_split(rtrim(line, ' '), ' ') END"

# Split the "text" column into lines. The text must end with a line break.
LINES = r"regexp_split_to_array(text, '\r\n|\n|\r')[:-2]"

TOKENIZE = f"""
SELECT line_id, unnest(range(len(tokens)))::INT AS pos, unnest(tokens) AS token
FROM (SELECT line_id, {TOKENS} AS tokens FROM text_lines)"""

WORD_COUNT = f"SELECT token AS word, count(*) AS n FROM ({TOKENIZE}) GROUP BY word"

DOCUMENT_WORD_COUNT = rf"""
WITH ended AS (
    SELECT CASE WHEN regexp_matches(text, '[\r\n]\z') THEN text ELSE text || chr(10) END AS text
    FROM documents WHERE documents.text <> ''),
lines AS (SELECT unnest({LINES}) AS line FROM ended)
SELECT word, count(*) AS n FROM (SELECT unnest({TOKENS}) AS word FROM lines) GROUP BY word"""
