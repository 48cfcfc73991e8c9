"""Predefined reports over a corpus folder. Each applies one operator and returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from flockwise.llm.corpus import held_out, deduplicate_by_id, select_texts
from flockwise.llm.decontamination import find_contamination
from flockwise.llm.exact_copies import group_exact_duplicates, without_white_space
from flockwise.llm.inputs import (
    load_tokenizer,
    read_benchmark,
    read_documents,
    read_labels,
)
from flockwise.llm.languages import identify_languages, train_language_model
from flockwise.llm.mixing import mix_sources, cyclic_weights
from flockwise.llm.near_copies import group_near_duplicates
from flockwise.llm.personal_data import find_personal_data
from flockwise.llm.quality import classify_quality
from flockwise.llm.repeated_passages import remove_repeated_passages
from flockwise.llm.token_counts import count_tokens
from flockwise.llm.token_files import read_token_files, write_token_files
from flockwise.session import scratch_folder

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_TOKENS = 512
END_ID = 2
MIN_QUALITY = 0.3


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII counts for ``BASE_KINDS``, a hash of those spans, and the offsets of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of at least 35 words, and report word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(read_documents(spark, folder), min_words=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document, with cyclic source weights 5, 2, 1 and a budget of 150% of the corpus."""
    mix = mix_sources(
        read_documents(spark, folder), cyclic_weights(5, 2, 1), volume=1.5, max_copies=2
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the ``CONTEXT_TOKENS`` context window."""
    counts = count_tokens(
        read_documents(spark, folder), load_tokenizer(tokenizer_folder)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on the labels that are not held out."""
    scores = classify_quality(
        read_documents(spark, folder), read_labels(spark, folder).filter(~held_out())
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_files(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset and checksum."""
    return export_tokens(read_documents(spark, folder), store, tokenizer_folder)


def export_tokens(
    docs: DataFrame, store: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Run the ``token_files`` report on any DataFrame of documents. ``store`` defaults to the shared scratch folder."""
    store = store or scratch_folder(docs.sparkSession, "token-files")
    write_token_files(docs, store, load_tokenizer(tokenizer_folder), END_ID)
    written = read_token_files(docs.sparkSession, store)
    return written.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group and text hash, both ignoring whitespace."""
    docs = read_documents(spark, folder)
    digest = sha2(without_white_space(col("text")), 256).alias("text_sha256")
    return group_exact_duplicates(docs).join(
        deduplicate_by_id(select_texts(docs)).select("doc_id", digest), "doc_id"
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, and whether it covers at least 5% of its words."""
    report = find_contamination(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard threshold of 0.85 over four-word shingles."""
    return group_near_duplicates(
        read_documents(spark, folder), shingle_words=4, threshold=0.85
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using prototypes trained on the documents that are not held out."""
    docs = read_documents(spark, folder)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


REPORTS = (
    personal_data,
    repeated_passages,
    source_mix,
    token_counts,
    quality_scores,
    token_files,
    exact_copies,
    contamination,
    near_copies,
    languages,
)
