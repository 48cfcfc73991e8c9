"""DuckDB reference queries for the plans in ``fitting`` that use fixed initial centers."""

from flockwise.plans.common_sql import (
    POINTS,
    START_CENTERS,
    SWEEP_CENTERS,
    VECTORS,
    distance,
    for_each_feature,
    fit,
    nearest_center_sql,
    snap_to_zero,
)

KMEANS_FIT = f"""
WITH RECURSIVE {POINTS}, {START_CENTERS}, {fit(200)}
SELECT cluster_id, {for_each_feature("c.{f}")}, n, sum({distance("p", "c")}) AS sum_dist, sum({distance("p", "c")} ** 2) AS sse,
       it AS rounds, shift < 0.001 AS converged
FROM ({nearest_center_sql("points", "entered")}) JOIN points p USING (point_id) JOIN fitted c USING (cluster_id)
GROUP BY ALL"""

KMEANS_SWEEP = f"""
WITH RECURSIVE {POINTS}, {SWEEP_CENTERS}, {fit(100)}
SELECT config_id, cluster_id, k, {for_each_feature("{f}")}, n, it AS rounds FROM fitted JOIN configs USING (config_id)"""

KMEANS_PER_AIRPORT = f"""
WITH RECURSIVE {POINTS}, {START_CENTERS},
starts AS (SELECT c.* REPLACE (origin AS config_id) FROM centers c, (SELECT DISTINCT origin FROM points)),
{fit(100, starts="starts", matching="p.origin IS NOT DISTINCT FROM c.config_id")}
SELECT config_id AS origin, cluster_id, {for_each_feature("{f}")}, n, it AS rounds FROM fitted"""

_DIMS = [f"x{dim}" for dim in range(64)]

KMEANS_WIDE_VECTORS = f"""
WITH RECURSIVE {VECTORS},
points AS (SELECT vec_id AS point_id, label, {for_each_feature("v[{i}] AS {f}", _DIMS)} FROM vectors),
centers AS (
    SELECT 0 AS config_id, label::BIGINT AS cluster_id, {for_each_feature("avg({f}) AS {f}", _DIMS)}
    FROM points WHERE label IS NOT NULL GROUP BY label),
{fit(200, names=_DIMS)}
SELECT point_id AS vec_id, label, cluster_id, {snap_to_zero(distance("p", "c", _DIMS))} AS dist, it AS rounds
FROM ({nearest_center_sql("points", "entered", _DIMS)}) JOIN points p USING (point_id) JOIN fitted c USING (cluster_id)"""
