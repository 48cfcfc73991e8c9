"""DuckDB reference queries for the plans in ``upkeep``, each written as a stateless full recomputation."""

from flockwise.plans.common_sql import (
    ASSIGNED,
    IS_VALID,
    MIN_MAX,
    POINTS,
    SAVED_STATS,
    START_CENTERS,
    SWEEP_CENTERS,
    TYPED_FLIGHTS,
    distance,
    for_each_feature,
    fit,
    nearest_center_sql,
    snap_to_zero,
)

KMEANS_FIT_RESUME = f"""
WITH RECURSIVE {POINTS}, {START_CENTERS}, {fit(200)},
entering AS (SELECT * REPLACE (it + 1 AS config_id) FROM steps)
SELECT it AS round_no, count(DISTINCT c.cluster_id)::INT AS k_effective, {snap_to_zero("max(shift)")} AS shift,
       sum({distance("p", "c")}) AS sum_dist, sum({distance("p", "c")} ** 2) AS sse
FROM ({nearest_center_sql("points", "entering")}) a JOIN points p USING (point_id)
JOIN steps c ON c.it = a.config_id AND c.cluster_id = a.cluster_id
GROUP BY it"""

KMEANS_SWEEP_RESUME = f"""
WITH RECURSIVE {POINTS}, {SWEEP_CENTERS}, {fit(100)},
ends AS (
    SELECT config_id, count(*)::INT AS k_effective, max(it) AS rounds, max(shift) < 0.001 AS converged
    FROM fitted GROUP BY config_id)
SELECT config_id, k, k_effective, rounds, converged, sum(dist) AS sum_dist, sum(dist * dist) AS sse
FROM ({nearest_center_sql("points", "fitted")}) JOIN ends USING (config_id) JOIN configs USING (config_id) GROUP BY ALL"""

# Deduplicate flight versions, then scale the valid ones using the saved statistics and assign them to clusters.
SCORED_VERSIONS = f"""{TYPED_FLIGHTS}, {SAVED_STATS}, {START_CENTERS},
versions AS MATERIALIZED (
    SELECT row_number() OVER () AS point_id, * FROM (SELECT DISTINCT flight_id, loaded_at, {for_each_feature("{f}")} FROM typed)),
points AS (
    SELECT point_id, flight_id, loaded_at, {for_each_feature("coalesce(" + MIN_MAX + ", 0.5) AS {f}")}
    FROM (SELECT * FROM versions WHERE {IS_VALID}), stats),
{ASSIGNED}"""

ASSIGNMENTS_UPSERT = f"""
WITH {SCORED_VERSIONS}
SELECT flight_id, loaded_at, cluster_id, dist FROM assigned
WHERE point_id IN (SELECT arg_max(point_id, loaded_at) FROM versions GROUP BY flight_id)"""

CLUSTER_TOTALS_MERGE = f"""
WITH {SCORED_VERSIONS},
months AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS month_start FROM flights),
latest AS (
    SELECT month_start, arg_max(point_id, loaded_at) AS point_id
    FROM months JOIN versions ON loaded_at < month_start + INTERVAL 1 MONTH GROUP BY month_start, flight_id)
SELECT month_start, cluster_id, count(*) AS n, {for_each_feature(snap_to_zero("avg({f})") + " AS {f}")}
FROM latest JOIN assigned USING (point_id) GROUP BY month_start, cluster_id"""
