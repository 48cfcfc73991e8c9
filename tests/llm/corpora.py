"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from flockwise.session import local_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = "anchor cell copies count digest group key label rate row salt score size spans start target".split()


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words. Different seeds share no passages unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence[str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    return local_table(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(n_partitions)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    passage = random_text(1, 60)
    long_text = random_text(2, 220_000)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "a",
        "a",
        "12 34",
        passage,
        passage,
        passage.upper(),
        f"{passage}\n",
    ]
    texts += [long_text, f"{long_text} end", "x" * 70_000, "again " * 3000]
    texts += ["naïve café 東京 😀 \x00   <|endoftext|> it's"]
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        (-(2**63), random_text(3, 40), None, None, None),
        (2**63 - 1, random_text(3, 40), "en", None, 1),
    ]
    rows += [(None, passage, "en", "s0", 1), (None, None, None, None, None)]
    return (
        rows
        + [(100, random_text(4, 50), "en", "s1", 1)] * 2
        + [(101, "one", "en", "s1", 3), (101, "two", "en", "s2", 3)]
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``edge_case_rows`` plus extra columns, including a non-orderable map with a dotted name."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS} | {
        "meta.tags": create_map(lit("a"), lit(1))
    }
    return local_table(spark, edge_case_rows(), SCHEMA).withColumns(extra_columns)


def texts_by_id(rows: Sequence[tuple]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def read_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read a Parquet table from ``data_dir`` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
