"""An interpretable quality classifier: a sparse rule ensemble over text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from flockwise.llm.rule_ensemble import RuleEnsemble, fit_rules
from flockwise.llm.scratch import stored
from flockwise.llm.text_statistics import STATISTICS, text_statistics
from flockwise.session import collect_bounded

MAX_TRAINING_ROWS = 30_000


def train_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the ``text_statistics`` rows that have a ``quality`` of 0 or 1 in ``labels``.

    Training uses a random sample of at most ``max_training_rows`` rows that is independent of partitioning. Null
    labels and labels with a null ID are ignored; a document with multiple labels uses the lowest.
    """
    labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    labeled = statistics.join(labels, "doc_id").withColumn(
        "draw", xxhash64("doc_id", lit(seed)) / 2.0**64 + 0.5
    )
    # Downsample first so the final top-k does not fetch a full sample from every partition.
    downsampled = labeled.filter(
        col("draw") * labeled.count() <= 1.2 * max_training_rows + 100
    )
    sample = downsampled.orderBy("draw", *STATISTICS).limit(max_training_rows)
    sample = collect_bounded(sample, "training rows", max_training_rows)
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rules(features, sample["label"].to_numpy().astype(float), seed=seed)


def score_quality(statistics: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, computed with native Spark expressions."""
    return statistics.select("doc_id", model.probability().alias("score"))


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train on the labeled documents and return ``doc_id`` and ``score`` for all documents. Texts are read once.

    A score depends only on the document's full text; null text is scored as an empty string. Unless both classes
    are present, every score is the smoothed fraction of positive labels, or 0.5 if there are no labels. Returns one
    row per input row, including rows with null or duplicate IDs. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    statistics = stored(text_statistics(docs), "text-statistics")
    return score_quality(
        statistics, train_quality_model(statistics, labels, max_training_rows)
    )
