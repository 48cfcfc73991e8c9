"""DuckDB reference queries for the plans in ``assignment``."""

from flockwise.flights import FEATURES
from flockwise.plans.common_sql import (
    ASSIGNED,
    MEANS,
    POINTS,
    START_CENTERS,
    SWEEP_CENTERS,
    distance,
    for_each_feature,
    nearest_center_sql,
    snap_to_zero,
)

_BASE_CTES = f"{POINTS}, {START_CENTERS}, {ASSIGNED}, {MEANS}"
_POS = "(row_number() OVER (ORDER BY cluster_id) - 1)::INT AS pos"

POINT_DISTANCES = f"WITH {_BASE_CTES} SELECT point_id, cluster_id, {distance('p', 'c')} AS dist FROM points p, centers c"

SUBSPACE_DISTANCES = f"""
WITH {_BASE_CTES} SELECT point_id, cluster_id, {distance("p", "c", FEATURES[:-1])} AS dist FROM points p, centers c"""

ASSIGN_NEAREST = f"""
WITH {_BASE_CTES}
SELECT point_id, p.carrier, p.origin, cluster_id, dist FROM flight_points p LEFT JOIN assigned USING (point_id)"""

SUBSPACE_ASSIGNMENT = f"""
WITH {_BASE_CTES}
SELECT point_id, s.cluster_id, s.dist, a.cluster_id AS full_cluster_id, a.dist AS full_dist,
       s.cluster_id <> a.cluster_id AS changed
FROM ({nearest_center_sql("points", "centers", FEATURES[:-1])}) s JOIN assigned a USING (point_id)"""

_FINITE_SQUARED_DISTANCE = for_each_feature(
    "CASE WHEN isfinite(p.{f}) THEN (p.{f} - c.{f}) * (p.{f} - c.{f}) ELSE 0 END",
    separator=" + ",
)

ASSIGN_INCOMPLETE_POINTS = f"""
WITH {START_CENTERS},
counted AS (SELECT *, {for_each_feature("coalesce(isfinite({f}), FALSE)::INT", separator=" + ")} AS n_known FROM flight_points)
SELECT point_id, n_known, cluster_id, CASE WHEN cluster_id IS NOT NULL THEN sqrt({_FINITE_SQUARED_DISTANCE}) END AS dist
FROM counted p LEFT JOIN centers c ON n_known > 0
WHERE n_known < {len(FEATURES)}
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY dist, cluster_id) = 1"""

ASSIGN_PER_CONFIG = f"""
WITH {POINTS}, {SWEEP_CENTERS}, {ASSIGNED}
SELECT config_id, point_id, k, cluster_id, dist FROM assigned JOIN configs USING (config_id)"""

ASSIGNMENT_MARGINS = f"""
SELECT point_id, cluster_id, dist, lead(cluster_id) OVER w AS second_cluster_id, lead(dist) OVER w AS second_dist,
       lead(dist) OVER w - dist AS margin
FROM ({POINT_DISTANCES})
WINDOW w AS (PARTITION BY point_id ORDER BY dist, cluster_id) QUALIFY row_number() OVER w = 1"""

CLUSTER_SUMS = f"""
WITH {_BASE_CTES} SELECT cluster_id, {_POS}, count(*) AS n, {for_each_feature("sum({f}) AS {f}")} FROM assigned GROUP BY cluster_id"""

CLUSTER_MEANS = f"""
SELECT cluster_id, feature, pos, n, sum_value, sum_value / n AS mean_value
FROM ({CLUSTER_SUMS}) UNPIVOT (sum_value FOR feature IN ({for_each_feature("{f}")}))"""

ORDER_CENTERS = (
    f"WITH {_BASE_CTES} SELECT {_POS}, cluster_id, {for_each_feature('{f}')} FROM means"
)

JOIN_CENTERS = f"""
WITH {_BASE_CTES}
SELECT point_id, cluster_id, n AS cluster_n, {snap_to_zero(distance("a", "m"))} AS dist
FROM assigned a JOIN means m USING (cluster_id)"""

CLUSTERING_COST = f"""
SELECT count(DISTINCT cluster_id)::INT AS k_effective, count(*) AS n, sum(dist) AS sum_dist, sum(dist * dist) AS sse
FROM ({JOIN_CENTERS})"""

CENTER_SHIFT = f"""
WITH {POINTS}, {SWEEP_CENTERS}, {ASSIGNED}, {MEANS},
moves AS (
    SELECT config_id, count(*)::INT AS k_effective, sum({distance("m", "c")}) AS moved
    FROM means m JOIN centers c USING (config_id, cluster_id) GROUP BY ALL),
costs AS (
    SELECT config_id, sum({distance("a", "m")}) AS sum_dist, sum({distance("a", "m")} ** 2) AS sse
    FROM assigned a JOIN means m USING (config_id, cluster_id) GROUP BY ALL)
SELECT config_id, k, k_effective, {snap_to_zero("moved")} AS shift, moved < 0.001 AS converged, sum_dist, sse
FROM configs JOIN moves USING (config_id) JOIN costs USING (config_id)"""
