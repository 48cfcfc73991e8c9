"""Feature scaling: statistics are fitted in one aggregation and applied as literals in a projection."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr

from flockwise.functions.columns import (
    columns_except,
    double,
    period_start,
    quote,
    unpivot_features,
    string,
)
from flockwise.functions.vectors import pack
from flockwise.session import collect_bounded, local_table

STATISTICS = ("mean_value", "std_value", "min_value", "max_value")


@dataclass(frozen=True)
class FeatureStats:
    """Summary statistics for one feature. ``std_value`` is the sample standard deviation, 0 for a constant feature."""

    mean_value: float | None = None
    std_value: float | None = None
    min_value: float | None = None
    max_value: float | None = None
    n: int = 0

    def merged(self, other: FeatureStats) -> FeatureStats:
        """Combine the statistics of two sets of rows using the pairwise update of Chan, Golub and LeVeque."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean_value - self.mean_value
        sum_squares = sum(
            (stats.n - 1) * stats.std_value * stats.std_value for stats in (self, other)
        )
        sum_squares += delta * delta * self.n * other.n / n
        return FeatureStats(
            self.mean_value + delta * other.n / n,
            math.sqrt(sum_squares / (n - 1)),
            min(self.min_value, other.min_value),
            max(self.max_value, other.max_value),
            n,
        )


Stats = Mapping[str, FeatureStats]


def stats_agg_expr(value: str) -> str:
    """Build a SQL aggregate returning the ``FeatureStats`` fields as a struct. Exact for a constant feature."""
    is_constant = f"min({value}) = max({value})"
    return f"""struct(
        if({is_constant}, min({value}), avg({value})) AS mean_value, if({is_constant}, 0D, stddev_samp({value})) AS std_value,
        min({value}) AS min_value, max({value}) AS max_value, count(*) AS n)"""


def fit_stats(df: DataFrame, features: Sequence[str]) -> dict[str, FeatureStats]:
    """Compute the statistics of all features in one pass over valid rows."""
    row = df.selectExpr(
        *[f"{stats_agg_expr(quote(name))} AS {quote(name)}" for name in features]
    ).first()
    return {
        name: FeatureStats(*stats) for name, stats in zip(features, row, strict=True)
    }


def fit_stats_by(
    df: DataFrame, key: str, features: Sequence[str]
) -> dict[Any, dict[str, FeatureStats]]:
    """Compute feature statistics grouped by a low-cardinality expression, such as a month or a cluster id."""
    stats_expr = expr(pack(stats_agg_expr(quote(name)) for name in features))
    groups = collect_bounded(
        df.groupBy(expr(key).alias("key")).agg(stats_expr.alias("stats")), "groups"
    )
    return {
        group["key"]: {
            name: FeatureStats(**fields)
            for name, fields in zip(features, group["stats"], strict=True)
        }
        for group in groups.to_pylist()
    }


def stats_table(spark: SparkSession, stats: Stats) -> DataFrame:
    """Convert statistics to their storage format, a DataFrame with one row per ``feature``."""
    rows = (
        (name, *[getattr(col_stats, field) for field in STATISTICS], col_stats.n)
        for name, col_stats in stats.items()
    )
    return local_table(
        spark, rows, f"feature string, {' double, '.join(STATISTICS)} double, n bigint"
    )


def load_stats(stats_df: DataFrame, features: Sequence[str]) -> dict[str, FeatureStats]:
    """Load saved statistics for the given features. Missing, null and non-finite values become ``None``."""
    filtered_df = stats_df.filter(
        f"feature IN ({', '.join(map(string, features))})"
    ).select("feature", *STATISTICS)
    stats = dict.fromkeys(features, FeatureStats())
    for row in collect_bounded(
        filtered_df, "rows of statistics", len(features)
    ).to_pylist():
        fields = {
            field: row[field]
            for field in STATISTICS
            if row[field] is not None and math.isfinite(row[field])
        }
        stats[row["feature"]] = FeatureStats(**fields)
    return stats


def min_max(value: str, stats: FeatureStats) -> str:
    """Map the fitted range to [0, 1], without clipping. 0.5 for a constant feature, null for an unknown range."""
    if stats.min_value is None or stats.max_value is None:
        return double(None)
    span = stats.max_value - stats.min_value
    return (
        f"({value} - {double(stats.min_value)}) / {double(span)}"
        if span
        else double(0.5)
    )


def z_score(value: str, stats: FeatureStats) -> str:
    """Subtract the mean and divide by the standard deviation. 0 for a constant feature, null if either is unknown."""
    return (
        double(None)
        if stats.mean_value is None
        else unit_std(f"({value} - {double(stats.mean_value)})", stats)
    )


def unit_std(value: str, stats: FeatureStats) -> str:
    """Divide by the standard deviation without centering. 0 for a constant feature, null if it is unknown."""
    return (
        double(0.0) if stats.std_value == 0 else f"{value} / {double(stats.std_value)}"
    )


SCALERS: dict[str, Callable[[str, FeatureStats], str]] = {
    "minmax": min_max,
    "zscore": z_score,
    "unit_std": unit_std,
}


def scale(
    df: DataFrame, stats: Stats, method: str = "minmax", suffix: str = "_scaled"
) -> DataFrame:
    """Replace each feature in ``stats`` with a scaled column named ``<feature><suffix>``."""
    exprs = [
        f"{SCALERS[method](quote(name), col_stats)} AS {quote(name + suffix)}"
        for name, col_stats in stats.items()
    ]
    return df.selectExpr(*columns_except(df, stats), *exprs)


def scaled_vector_expr(stats: Stats, method: str = "minmax") -> str:
    """Build a SQL expression that assembles the scaled features into one vector, in the order of ``stats``."""
    return pack(
        SCALERS[method](quote(name), col_stats) for name, col_stats in stats.items()
    )


def invert_min_max(vector: str, stats: Stats) -> list[str]:
    """Build SQL expressions that convert a min-max scaled vector back to feature columns in their original units."""
    return [
        f"{low} + {vector}[{dim}] * ({high} - {low}) AS {quote(name)}"
        for dim, (name, (low, high)) in enumerate(_range_literals(stats).items())
    ]


def count_out_of_range(stats: Stats) -> str:
    """Build a SQL expression that counts a row's features that are strictly outside their fitted range."""
    ranges = _range_literals(stats).items()
    return " + ".join(
        f"if({quote(name)} NOT BETWEEN {low} AND {high}, 1, 0)"
        for name, (low, high) in ranges
    )


def _range_literals(stats: Stats) -> dict[str, tuple[str, str]]:
    return {
        name: (double(col_stats.min_value), double(col_stats.max_value))
        for name, col_stats in stats.items()
    }


def standardize_vectors(points_df: DataFrame, width: int) -> DataFrame:
    """Return z-scores of wide vectors in long format: the passthrough columns, ``dim`` and ``scaled``.

    The query plan size is independent of width, whereas one column per dimension would exceed codegen limits.
    """
    passthrough_cols = columns_except(points_df, ["features"])
    long_df = points_df.selectExpr(
        *passthrough_cols, "posexplode(features) AS (dim, value)"
    )
    agg_df = long_df.groupBy("dim").agg(expr(stats_agg_expr("value")).alias("stats"))
    stats_df = points_df.sparkSession.createDataFrame(
        collect_bounded(agg_df, "dimensions", width), agg_df.schema
    )
    scaled_expr = (
        "coalesce(try_divide(value - stats.mean_value, stats.std_value), 0D) AS scaled"
    )
    return long_df.join(broadcast(stats_df), "dim").selectExpr(
        *passthrough_cols, "dim", scaled_expr
    )


def range_drift(df: DataFrame, stats: Stats, time_col: str) -> DataFrame:
    """Return counts outside the saved range and the mean shift in saved standard deviations, per month and feature."""

    def build_drift_expr(value: str, baseline: FeatureStats) -> str:
        n_below = (
            "NULL"
            if baseline.min_value is None
            else f"count_if({value} < {double(baseline.min_value)})"
        )
        n_above = (
            "NULL"
            if baseline.max_value is None
            else f"count_if({value} > {double(baseline.max_value)})"
        )
        shift = (
            z_score(f"avg({value})", baseline) if baseline.std_value else double(None)
        )
        return f"struct(bigint({n_below}) AS n_below, bigint({n_above}) AS n_above, {shift} AS mean_shift) AS {value}"

    monthly_df = df.groupBy(expr(period_start(time_col)).alias("month_start")).agg(
        count("*").alias("n"),
        *[
            expr(build_drift_expr(quote(name), baseline))
            for name, baseline in stats.items()
        ],
    )
    return unpivot_features(monthly_df, list(stats)).selectExpr(
        "month_start", "feature", "* EXCEPT (month_start, feature)"
    )
