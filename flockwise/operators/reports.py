"""Reports for interpreting clustering results.

Most take assigned rows, with ``cluster_id`` and usually ``dist``. The data may be heavily skewed toward one cluster
or group, so rows are pre-aggregated or filtered within each task before they are shuffled by either key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lag,
    lit,
    map_from_entries,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from flockwise.functions.columns import literal, period_start, quote, unpivot_features
from flockwise.functions.vectors import pack
from flockwise.operators.assign import assign
from flockwise.operators.centers import Centers
from flockwise.operators.order_statistics import RankSearch, order_statistics
from flockwise.operators.scaling import stats_agg_expr, fit_stats_by
from flockwise.session import cached, collect_bounded, cut_lineage, local_table


def profile_clusters(assigned_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n``, mean, standard deviation, minimum, exact median and maximum per cluster and feature column."""
    spark = assigned_df.sparkSession
    with cached(assigned_df.select("cluster_id", *map(quote, features))) as features_df:
        cluster_stats = fit_stats_by(features_df, "cluster_id", features)
        groups = [
            (cluster_id, name, cluster_stats[cluster_id][name])
            for cluster_id in cluster_stats
            for name in features
        ]
        median_ranks = [
            ((stats.n + 1) // 2, stats.n // 2 + 1) for _, _, stats in groups
        ]
        searches = [
            RankSearch(group, rank, stats.min_value, stats.max_value, stats.n)
            for group, (_, _, stats) in enumerate(groups)
            for rank in median_ranks[group]
        ]
        index_df = broadcast(
            local_table(
                spark, enumerate(cluster_stats), "_place bigint, cluster_id bigint"
            )
        )
        long_df = features_df.join(index_df, "cluster_id").selectExpr(
            "_place", f"posexplode({pack(map(quote, features))})"
        )
        values = order_statistics(
            long_df.selectExpr(
                f"_place * {len(features)} + pos AS group", "col AS value"
            ),
            searches,
        )

    medians = [
        values[group, lower] / 2 + values[group, upper] / 2
        for group, (lower, upper) in enumerate(median_ranks)
    ]
    profile_rows = (
        (
            cluster_id,
            name,
            stats.n,
            stats.mean_value,
            stats.std_value,
            stats.min_value,
            median,
            stats.max_value,
        )
        for (cluster_id, name, stats), median in zip(groups, medians, strict=True)
    )
    stats_schema = "mean_value double, std_value double, min_value double, median_value double, max_value double"
    return local_table(
        spark,
        profile_rows,
        f"cluster_id bigint, feature string, n bigint, {stats_schema}",
    )


def find_outliers(assigned_df: DataFrame, pct: int = 99) -> DataFrame:
    """Return rows at or beyond their cluster's ``radius``, the exact ``pct``-th percentile of its distances."""
    with cached(
        assigned_df.select(col("cluster_id").alias("group"), col("dist").alias("value"))
    ) as dist_df:
        ranges_df = dist_df.groupBy("group").agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("inside"),
        )
        ranks_df = ranges_df.withColumn(
            "rank", expr(f"greatest(1, (inside * {pct:d} + 99) div 100)")
        )
        radii = order_statistics(
            dist_df,
            [
                RankSearch(**row)
                for row in collect_bounded(ranks_df, "clusters").to_pylist()
            ],
        )
    rows = [(cluster_id, radius) for (cluster_id, _), radius in radii.items()]
    radii_df = local_table(
        assigned_df.sparkSession, rows, "cluster_id bigint, radius double"
    )
    # With a plain comparison, Catalyst would infer a null filter that computes every distance a second time.
    return assigned_df.join(broadcast(radii_df), "cluster_id").filter(
        "coalesce(dist >= radius, FALSE)"
    )


def find_representatives(assigned_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` rows nearest to each center, ranked from 1 in ``place``; ties go to the lowest ``point_id``.

    Spark applies the limit within each task first, so only ``count`` rows per task and cluster are shuffled.
    """
    rank = row_number().over(
        Window.partitionBy("cluster_id").orderBy("dist", "point_id")
    )
    return assigned_df.withColumn("place", rank).filter(col("place") <= count)


def distance_quantiles(
    assigned_df: DataFrame, percentiles: Sequence[int], accuracy: int = 2_000
) -> DataFrame:
    """Return ``(cluster_id, pct, n, radius)`` from mergeable sketches, with rank error at most n / ``accuracy``."""
    radii = percentile_approx("dist", [pct / 100 for pct in percentiles], accuracy)
    quantiles_df = assigned_df.groupBy("cluster_id").agg(
        F.count("*").alias("n"), radii.alias("radius")
    )
    with_pct_df = quantiles_df.withColumn("pct", lit(list(percentiles)))
    return with_pct_df.select(
        "cluster_id", "n", inline(arrays_zip("pct", "radius"))
    ).select("cluster_id", "pct", "n", "radius")


def cluster_mix(assigned_df: DataFrame, key: str) -> DataFrame:
    """Return the cluster distribution for each value of ``key``: ``n``, ``<key>_share``, ``lift`` and ``is_top``.

    ``lift`` is the share divided by the cluster's share of all rows. ``is_top`` marks the key's largest cluster.
    """
    counts_df = cut_lineage(
        assigned_df.groupBy(key, "cluster_id").agg(F.count("*").alias("n"))
    )
    sizes = collect_bounded(
        counts_df.groupBy("cluster_id").agg(F.sum("n").alias("n")), "clusters"
    ).to_pydict()
    total = sum(sizes["n"])
    shares = [
        (cluster_id, n / total)
        for cluster_id, n in zip(sizes["cluster_id"], sizes["n"], strict=True)
    ]
    overall_df = local_table(
        assigned_df.sparkSession, shares, "cluster_id bigint, overall_share double"
    )
    key_window = Window.partitionBy(key)
    share = col("n") / F.sum("n").over(key_window)
    return counts_df.join(broadcast(overall_df), "cluster_id").select(
        key,
        "cluster_id",
        "n",
        share.alias(f"{key}_share"),
        (share / col("overall_share")).alias("lift"),
        (row_number().over(key_window.orderBy(desc("n"), "cluster_id")) == 1).alias(
            "is_top"
        ),
    )


def explained_variance(assigned_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``total_ss``, ``within_ss`` and the fraction of variance ``explained`` by the clusters, per feature."""
    agg_exprs = [
        expr(f"{stats_agg_expr(name)} AS {name}") for name in map(quote, features)
    ]
    stats_df = unpivot_features(
        assigned_df.groupBy("cluster_id").agg(*agg_exprs), features
    )
    n = col("n")
    mean = col("mean_value")
    feature_window = Window.partitionBy("feature")
    stats_df = stats_df.withColumn(
        "offset",
        mean - F.sum(n * mean).over(feature_window) / F.sum(n).over(feature_window),
    )

    within_ss = F.sum((n - 1) * col("std_value") ** 2)
    has_variance = F.min("min_value") < F.max("max_value")
    total_ss = when(has_variance, within_ss + F.sum(n * col("offset") ** 2)).otherwise(
        0.0
    )
    return stats_df.groupBy("feature").agg(
        total_ss.alias("total_ss"),
        within_ss.alias("within_ss"),
        (1 - try_divide(within_ss, total_ss)).alias("explained"),
    )


def monthly_drift(
    assigned_df: DataFrame, time_col: str, cluster_ids: Sequence[int]
) -> DataFrame:
    """Return ``n``, ``month_share``, ``mean_dist`` and ``share_change`` per month and cluster, even empty clusters.

    ``share_change`` is the difference from the previous calendar month, and is null if that month has no rows.
    """
    dated_df = assigned_df.filter(col(time_col).isNotNull()).withColumn(
        "month_start", expr(period_start(time_col))
    )
    stats_df = dated_df.groupBy("month_start", "cluster_id").agg(
        F.count("*").alias("n"), avg("dist").alias("mean_dist")
    )
    stats_by_cluster = map_from_entries(
        collect_list(struct("cluster_id", struct("n", "mean_dist")))
    )
    monthly_df = stats_df.groupBy("month_start").agg(
        F.sum("n").alias("total"), stats_by_cluster.alias("cells")
    )

    cluster_stats = col("cells")[col("cluster_id")]
    n = coalesce(cluster_stats["n"], lit(0))
    dense_df = monthly_df.selectExpr(
        "*", f"explode({literal(list(cluster_ids), 'array<bigint>')}) AS cluster_id"
    ).select(
        "month_start",
        "cluster_id",
        n.alias("n"),
        (n / col("total")).alias("month_share"),
        cluster_stats["mean_dist"].alias("mean_dist"),
    )
    cluster_window = Window.partitionBy("cluster_id").orderBy("month_start")
    is_consecutive_month = add_months(
        lag("month_start").over(cluster_window), 1
    ) == col("month_start")
    share_change = col("month_share") - lag("month_share").over(cluster_window)
    return dense_df.withColumn("share_change", when(is_consecutive_month, share_change))


def cluster_migration(
    points_df: DataFrame, old_centers: Centers, new_centers: Centers
) -> DataFrame:
    """Return the cluster transitions between two models as ``(old_cluster_id, new_cluster_id, n, share_of_old)``."""
    labeled_df = assign(assign(points_df, old_centers, "old_"), new_centers, "new_")
    transitions_df = labeled_df.groupBy("old_cluster_id", "new_cluster_id").agg(
        F.count("*").alias("n")
    )
    return transitions_df.withColumn(
        "share_of_old", col("n") / F.sum("n").over(Window.partitionBy("old_cluster_id"))
    )
