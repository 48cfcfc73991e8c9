"""Resample sources to target sizes by entropy balancing.

Each document gets a sampling rate between 0 and ``max_copies`` such that every source reaches its target word count.
The solution that minimizes relative entropy to the baseline of sampling every document once is

    rate = min(max_copies, exp(tilt * size))

with one multiplier ``tilt`` per source. The multipliers are found by Newton's method on the convex dual problem, and
the rates are then rounded to integer copy counts. Rates deviate further from 1 for long documents than for short ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flockwise.llm.arrays import mix64
from flockwise.llm.corpus import Columns, map_slices, deduplicate_by_id, select_texts
from flockwise.llm.scratch import stored
from flockwise.llm.words import Words
from flockwise.session import cached, collect_bounded, local_table

# Takes all source names in code point order, with None last, and returns one weight per source.
Weights = Callable[[Sequence[str | None]], Sequence[float]]

MAX_NEWTON_STEPS = 100
RELATIVE_TOLERANCE = 1e-6


def cyclic_weights(*pattern: float) -> Weights:
    """Return a function that assigns the given weights to sources in round-robin order."""
    return lambda sources: list(
        itertools.islice(itertools.cycle(pattern), len(sources))
    )


def allocate_budget(
    budget: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess until no limit is exceeded."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum() or 1.0
        allocations = np.where(
            is_capped,
            limits,
            (budget - limits[is_capped].sum()) * weights / uncapped_weight,
        )
        if not (allocations > limits).any():
            return allocations
        is_capped |= allocations > limits


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    cell_docs: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for each document.

    Sizes are counts of words delimited by ASCII whitespace. A budget of ``volume`` times the corpus size is allocated
    across ``source`` values by ``weights``, with each source capped at ``max_copies`` times its own size. Raises
    ``TooLargeError`` if there are too many sources to collect to the driver.

    For rounding, each source is hash-partitioned into cells of about ``cell_docs`` documents, so no task holds an
    entire large source. Each cell's word count is within half a document of the total implied by its rates. Copy
    counts are deterministic for a given ``seed``, regardless of input partitioning.

    A null source is treated as a separate source. Null or empty text has size 0 and gets one copy, unless its source
    has words but a zero target. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the
    greatest row. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "volume must not be negative, and max_copies must be at least 1"
        )
    docs = deduplicate_by_id(
        select_texts(docs, col("source").cast("string").alias("source"))
    )
    sizes = stored(
        map_slices(docs, _count_words, "doc_id bigint, source string, size bigint"),
        "document-sizes",
    )

    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("n_docs")
    )
    totals = collect_bounded(totals, "sources").sort_by("source")
    source_names = totals["source"].to_pylist()
    source_sizes = totals["size"].to_numpy()
    limits = float(max_copies) * source_sizes
    targets = allocate_budget(
        volume * source_sizes.sum(), np.array(weights(source_names), float), limits
    )

    def with_sampling_rates(df: DataFrame, tilts: np.ndarray) -> DataFrame:
        sources = local_table(
            docs.sparkSession,
            zip(
                source_names,
                itertools.count(),
                source_sizes,
                totals["n_docs"].to_numpy(),
                targets,
                tilts,
            ),
            "name string, number int, source_size bigint, source_docs bigint, target double, tilt double",
        )
        joined = df.join(broadcast(sources), col("source").eqNullSafe(col("name")))
        return joined.withColumn("rate", _sampling_rate(max_copies))

    with cached(sizes.groupBy("source", "size").count()) as histogram:
        tilts = _solve_dual(
            lambda tilts: _moments(with_sampling_rates(histogram, tilts), max_copies),
            targets,
            limits,
        )

    cell = pmod(xxhash64("doc_id"), ceil(col("source_docs") / cell_docs)).alias("cell")
    rates = with_sampling_rates(sizes, tilts).select(
        "number", cell, "doc_id", "size", "source_size", "target", "rate"
    )
    return rates.groupBy("number", "cell").applyInArrow(
        lambda group: _round_rates_to_copies(
            group.drop_columns(["number", "cell"]).sort_by("doc_id"), seed
        ),
        "doc_id bigint, size bigint, source_size bigint, target double, rate double, copies bigint",
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, according to the ``copies`` value for its id in ``mix``."""
    copy_counts = mix.filter("copies > 0").select("doc_id", "copies")
    joined = docs.select("doc_id", struct("*").alias("row")).join(copy_counts, "doc_id")
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _count_words(batch: pa.RecordBatch) -> Columns:
    return batch["doc_id"], batch["source"], Words.of(batch["text"]).counts


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(
        (col("tilt") > -np.inf).cast("double")
    )


def _moments(histogram: DataFrame, max_copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute each source's expected word count and its derivative with respect to the tilt.

    These give the dual's gradient and Hessian. Sources are disjoint, so the Hessian is diagonal. Sums use decimals
    so that the result does not depend on row order.
    """
    expected_words = col("rate") * col("size") * col("count")
    derivative = when(col("rate") < max_copies, expected_words * col("size")).otherwise(
        0.0
    )
    sums = (
        F.sum(term.cast("decimal(38, 9)")).cast("double")
        for term in (expected_words, derivative)
    )
    moments = collect_bounded(
        histogram.groupBy("number").agg(*sums), "sources"
    ).sort_by("number")
    return moments[1].to_numpy(), moments[2].to_numpy()


def _solve_dual(
    compute_moments: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Solve for all tilts by Newton's method, falling back to bisection when a step leaves the root's bracket."""
    tilts = np.select([targets >= limits, targets <= 0], [np.inf, -np.inf], 0.0)
    lower = np.full(len(tilts), -np.inf)
    upper = np.full(len(tilts), np.inf)
    for _ in range(MAX_NEWTON_STEPS):
        expected_words, derivative = compute_moments(tilts)
        residual = expected_words - targets
        unconverged = np.abs(residual) > np.maximum(RELATIVE_TOLERANCE * targets, 0.01)
        if not unconverged.any():
            return tilts
        lower = np.where(residual < 0, tilts, lower)
        upper = np.where(residual > 0, tilts, upper)
        with np.errstate(divide="ignore", invalid="ignore"):
            next_tilts = tilts - residual / derivative
            next_tilts = np.where(
                (lower < next_tilts) & (next_tilts < upper),
                next_tilts,
                (lower + upper) / 2,
            )
        tilts = np.where(unconverged, next_tilts, tilts)
    raise ArithmeticError(f"the rates did not converge in {MAX_NEWTON_STEPS} steps")


def _round_rates_to_copies(cell: pa.Table, seed: int) -> pa.Table:
    """Floor the rates, then fill the remaining word budget by rounding up in random order, weighted by fraction."""
    sizes = cell["size"].to_numpy()
    fractions, integer_parts = np.modf(cell["rate"].to_numpy())
    copies = integer_parts.astype(np.int64)
    candidates = np.flatnonzero(fractions)
    draws = (
        mix64(
            mix64(cell["doc_id"].to_numpy()[candidates]) + mix64(np.array([seed + 1]))
        )
        / 2.0**64
    )
    # Pareto sampling: ranking by this odds ratio gives each document an inclusion probability close to its fraction.
    order = candidates[
        np.argsort(
            draws
            * (1 - fractions[candidates])
            / ((1 - draws) * fractions[candidates] + 1e-300)
        )
    ]

    copies[order] += _greedy_fill(
        sizes[order], float(np.sum(fractions[order] * sizes[order]))
    )
    return cell.append_column("copies", pa.array(copies))


def _greedy_fill(sizes: np.ndarray, budget: float) -> np.ndarray:
    """Return a mask that greedily fills ``budget``, refined by the one addition or swap that most reduces the error."""
    selected = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes.tolist()):
        if size <= budget:
            selected[i], budget = True, budget - size
    if selected.all():
        return selected
    # Model an addition as a swap with a dummy document of size 0.
    sizes = np.append(sizes, 0)
    selected = np.append(selected, True)
    swap_in = np.flatnonzero(~selected)
    swap_out = np.flatnonzero(selected)[np.argsort(sizes[selected], kind="stable")]
    swap_out = swap_out[
        np.searchsorted(
            (sizes[swap_out[1:]] + sizes[swap_out[:-1]]) / 2, sizes[swap_in] - budget
        )
    ]
    errors = np.abs(sizes[swap_in] - sizes[swap_out] - budget)
    if errors.min() < budget:
        selected[swap_in[errors.argmin()]], selected[swap_out[errors.argmin()]] = (
            True,
            False,
        )
    return selected[:-1]
