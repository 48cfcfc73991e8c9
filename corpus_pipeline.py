"""Corpus pipeline: language filtering, near-duplicate removal, decontamination, source mixing and token export.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, including extra ones, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from flockwise.llm.corpus import deduplicate_by_id
from flockwise.llm.decontamination import find_contamination
from flockwise.llm.inputs import read_benchmark, read_documents
from flockwise.llm.languages import filter_known_languages, train_language_model
from flockwise.llm.membership import anti_join_ids
from flockwise.llm.mixing import mix_sources, repeat_documents, cyclic_weights
from flockwise.llm.near_copies import group_near_duplicates
from flockwise.llm.queries import export_tokens
from flockwise.llm.scratch import ScratchDir, stored
from flockwise.session import build_session


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labeled documents and drop texts that match no known language.

    Drops null texts, texts with no letters, and texts that score no better than chance against every prototype.
    A null ``lang`` alone does not drop a row. If no document is labeled, every text containing a letter is kept.
    """
    model = train_language_model(docs)
    return filter_known_languages(docs, model, min_score=model.chance_score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group (5-word shingles, 0.8 similarity).

    Texts with no words are kept. Null ids are dropped, and duplicate ids resolve to the row that sorts highest.
    """
    docs = deduplicate_by_id(docs)
    groups = group_near_duplicates(docs, shingle_words=5, threshold=0.8)
    return anti_join_ids(docs, groups.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from the benchmark in ``sf_dir``.

    Texts with no words are kept. Before the check, null ids are dropped and duplicate ids resolve to the row that
    sorts highest.
    """
    docs = deduplicate_by_id(docs)
    report = find_contamination(docs, read_benchmark(spark, sf_dir))
    return anti_join_ids(docs, report.filter("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to cyclic source weights of 5, 2, 1, targeting 150% of the word count.

    Upsampled documents keep their id. Before mixing, null ids are dropped and duplicate ids resolve to the row that
    sorts highest.
    """
    docs = deduplicate_by_id(docs)
    return repeat_documents(
        docs, mix_sources(docs, cyclic_weights(5, 2, 1), volume=1.5, max_copies=2)
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return its location and checksum as read back."""
    return export_tokens(docs, store)


STAGES = [
    ("language_id", drop_unknown_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, store: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    Token files are written to ``store``, which must be a new path, or by default to the shared scratch directory.
    """
    *transform_stages, (_, export) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchDir(spark, "corpus-stages") as scratch:
        for _, stage in transform_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(export(spark, docs, sf_dir, store=store), "corpus-report")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus of raw documents into token files."
    )
    parser.add_argument(
        "corpus",
        metavar="CORPUS",
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="where to write the token files"
    )
    options = parser.parse_args()
    run(build_session("flockwise"), options.corpus, store=options.output).show()
