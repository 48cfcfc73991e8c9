"""Shared SQL fragments for the DuckDB reference queries.

The reference queries are for validation only. They are deliberately naive, compare every point with every
center, and share no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Sequence

from flockwise.flights import FEATURES


def for_each_feature(
    template: str, names: Sequence[str] = FEATURES, separator: str = ", "
) -> str:
    """Render the template per feature and join the results. ``{f}`` is the name and ``{i}`` the one-based index."""
    return separator.join(
        template.format(f=name, i=index) for index, name in enumerate(names, start=1)
    )


def number(column: str) -> str:
    """Build an expression that parses a string column as a finite double, or null if invalid."""
    trimmed = rf"regexp_replace({column}, '^[\s\v]+|[\s\v]+$', '', 'g')"
    is_decimal = rf"regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END"


def snap_to_zero(value: str) -> str:
    """Build an expression that replaces near-zero floating-point error with 0."""
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0.0 ELSE {value} END"


def distance(left: str, right: str, names: Sequence[str] = FEATURES) -> str:
    """Build an expression for the Euclidean distance between the features of two table aliases."""
    diff = f"({left}.{{f}} - {right}.{{f}})"
    return f"sqrt({for_each_feature(f'{diff} * {diff}', names, ' + ')})"


def nearest_center_sql(
    points: str, centers: str, names: Sequence[str] = FEATURES, matching: str = "TRUE"
) -> str:
    """Build a query for each point's nearest center per configuration: ``(config_id, point_id, cluster_id, dist)``."""
    return f"""
        SELECT config_id, point_id, arg_min(cluster_id, (dist, cluster_id)) AS cluster_id, min(dist) AS dist
        FROM (SELECT c.config_id, p.point_id, c.cluster_id, {distance("p", "c", names)} AS dist
              FROM {points} p, {centers} c WHERE {matching})
        GROUP BY ALL"""


def fit(
    max_iterations: int,
    points: str = "points",
    starts: str = "centers",
    names: Sequence[str] = FEATURES,
    distance_features: Sequence[str] | None = None,
    matching: str = "TRUE",
) -> str:
    """Build recursive CTEs for Lloyd's algorithm.

    ``steps`` holds the centers of non-empty clusters after each iteration ``it``. ``fitted`` holds the last
    iteration's output centers and ``entered`` its input centers. Distances use only ``distance_features``.
    """
    distance_features = distance_features or names
    return f"""
    steps AS (
        SELECT config_id, cluster_id, 0 AS it, 0::BIGINT AS n, 'inf'::DOUBLE AS shift, {for_each_feature("{f}", names)}
        FROM {starts}
        UNION ALL (
            WITH running AS (SELECT * FROM steps WHERE shift >= 0.001 AND it < {max_iterations}),
            means AS (
                SELECT a.config_id, a.cluster_id, count(*) AS n, {for_each_feature("avg(p.{f}) AS {f}", names)}
                FROM ({nearest_center_sql(points, "running", distance_features, matching)}) a JOIN {points} p USING (point_id)
                GROUP BY ALL)
            SELECT m.config_id, m.cluster_id, c.it + 1, m.n,
                   sum({distance("m", "c", distance_features)}) OVER (PARTITION BY m.config_id), {for_each_feature("m.{f}", names)}
            FROM means m JOIN running c
              ON m.config_id IS NOT DISTINCT FROM c.config_id AND m.cluster_id = c.cluster_id)),
    fitted AS (SELECT * FROM steps QUALIFY it = max(it) OVER (PARTITION BY config_id) AND it > 0),
    entered AS (SELECT * FROM steps QUALIFY it = max(it) OVER (PARTITION BY config_id) - 1)"""


def _valid_centers_cte(table: str, config_id: str) -> str:
    return f"""centers AS (
        SELECT {config_id} AS config_id, cluster_id, {for_each_feature("center[{i}] AS {f}")} FROM {table}
        WHERE len(center) = {len(FEATURES)} AND {for_each_feature("isfinite(center[{i}])", separator=" AND ")})"""


POINTS = f"points AS (SELECT * FROM flight_points WHERE {for_each_feature('isfinite({f})', separator=' AND ')})"
START_CENTERS = _valid_centers_cte("start_centers", "0")
SWEEP_CENTERS = f"""{_valid_centers_cte("sweep_centers", "config_id")},
    configs AS (SELECT config_id, count(*)::INT AS k FROM centers GROUP BY ALL)"""
ASSIGNED = f"assigned AS (SELECT * FROM ({nearest_center_sql('points', 'centers')}) JOIN points USING (point_id))"
MEANS = f"means AS (SELECT config_id, cluster_id, count(*) AS n, {for_each_feature('avg({f}) AS {f}')} FROM assigned GROUP BY ALL)"

TYPED_FLIGHTS = f"typed AS (SELECT * REPLACE ({for_each_feature(number('{f}') + ' AS {f}')}) FROM flights)"
IS_VALID = for_each_feature("{f} IS NOT NULL", separator=" AND ")
VALID_FLIGHTS = f"{TYPED_FLIGHTS}, valid AS (SELECT * FROM typed WHERE {IS_VALID})"

# Single-row CTEs with <feature>_min, _max, _mean and _std, computed from valid flights or read from saved statistics.
FITTED_STATS = f"""stats AS (
    SELECT {for_each_feature("min({f}) AS {f}_min, max({f}) AS {f}_max, avg({f}) AS {f}_mean")},
           {for_each_feature("CASE WHEN min({f}) = max({f}) THEN 0 ELSE stddev_samp({f}) END AS {f}_std")}
    FROM valid)"""
SAVED_STATS = "stats AS (SELECT {} FROM scaler_stats)".format(
    ", ".join(
        for_each_feature(
            f"max({stat}_value) FILTER (feature = '{{f}}' AND isfinite({stat}_value)) AS {{f}}_{stat}"
        )
        for stat in ("min", "max", "mean", "std")
    )
)
MIN_MAX = "CASE WHEN {f}_min = {f}_max THEN 0.5 ELSE ({f} - {f}_min) / ({f}_max - {f}_min) END"
Z_SCORE = "CASE WHEN {f}_std = 0 AND {f}_mean IS NOT NULL THEN 0.0 ELSE ({f} - {f}_mean) / {f}_std END"

VECTORS = """vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)"""
