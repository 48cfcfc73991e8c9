"""DuckDB reference queries for the exact plans in ``reporting``."""

from flockwise.plans.common_sql import (
    ASSIGNED,
    MIN_MAX,
    FITTED_STATS,
    POINTS,
    START_CENTERS,
    VALID_FLIGHTS,
    Z_SCORE,
    for_each_feature,
    fit,
    nearest_center_sql,
)

_BASE_CTES = f"{POINTS}, {START_CENTERS}, {ASSIGNED}"
_RAW_CTES = f"""{VALID_FLIGHTS}, {FITTED_STATS}, {START_CENTERS},
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS point_id, {for_each_feature("{f}")} FROM valid)"""

CLUSTER_PROFILES = f"""
WITH {_RAW_CTES}, points AS (SELECT point_id, {for_each_feature(MIN_MAX + " AS {f}")} FROM numbered, stats),
labeled AS (SELECT * FROM numbered JOIN ({nearest_center_sql("points", "centers")}) USING (point_id))
SELECT cluster_id, feature, count(*) AS n, avg(x) AS mean_value, coalesce(stddev_samp(x), 0) AS std_value,
       min(x) AS min_value, median(x) AS median_value, max(x) AS max_value
FROM labeled UNPIVOT (x FOR feature IN ({for_each_feature("{f}")})) GROUP BY cluster_id, feature"""

AIRPORT_CLUSTER_MIX = f"""
WITH {_BASE_CTES}, counts AS (SELECT origin, cluster_id, count(*) AS n FROM assigned GROUP BY ALL)
SELECT origin, cluster_id, n, n / sum(n) OVER (PARTITION BY origin) AS origin_share,
       origin_share / (sum(n) OVER (PARTITION BY cluster_id) / sum(n) OVER ()) AS lift,
       row_number() OVER (PARTITION BY origin ORDER BY n DESC, cluster_id) = 1 AS is_top
FROM counts"""

CLUSTER_OUTLIERS = f"""
WITH {_BASE_CTES},
radii AS (
    SELECT cluster_id, list_sort(list(dist))[ceil(99 * count(*) / 100)::INT] AS radius
    FROM assigned GROUP BY cluster_id)
SELECT point_id, cluster_id, dist, radius FROM assigned JOIN radii USING (cluster_id) WHERE dist >= radius"""

CLUSTER_REPRESENTATIVES = f"""
WITH {_BASE_CTES}
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY dist, point_id))::INT AS place,
       point_id, origin, dist
FROM assigned QUALIFY place <= 5"""

FEATURE_SEPARATION = f"""
WITH {_BASE_CTES},
cells AS (
    SELECT feature, x, avg(x) OVER (PARTITION BY feature) AS overall,
           avg(x) OVER (PARTITION BY feature, cluster_id) AS own
    FROM assigned UNPIVOT (x FOR feature IN ({for_each_feature("{f}")})))
SELECT feature, (min(x) < max(x))::INT * sum((x - overall) ** 2) AS total_ss,
       (min(x) < max(x))::INT * sum((x - own) ** 2) AS within_ss, 1 - within_ss / nullif(total_ss, 0) AS explained
FROM cells GROUP BY feature"""

MONTHLY_CLUSTER_DRIFT = f"""
WITH {_BASE_CTES},
dated AS (
    SELECT *, date_trunc('month', scheduled_at)::DATE AS month_start FROM assigned WHERE scheduled_at IS NOT NULL),
grid AS (SELECT m.*, cluster_id FROM (SELECT month_start, count(*) AS total FROM dated GROUP BY ALL) m, centers),
shares AS (
    SELECT month_start, cluster_id, count(point_id) AS n, n / total AS month_share, avg(dist) AS mean_dist
    FROM grid LEFT JOIN dated USING (month_start, cluster_id) GROUP BY month_start, cluster_id, total)
SELECT s.*, s.month_share - earlier.month_share AS share_change
FROM shares s LEFT JOIN shares earlier
  ON earlier.cluster_id = s.cluster_id AND earlier.month_start + INTERVAL 1 MONTH = s.month_start"""

REFIT_MIGRATION = f"""
WITH RECURSIVE {_BASE_CTES}, {fit(200)}
SELECT a.cluster_id AS old_cluster_id, b.cluster_id AS new_cluster_id, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY a.cluster_id) AS share_of_old
FROM assigned a JOIN ({nearest_center_sql("points", "fitted")}) b USING (point_id) GROUP BY a.cluster_id, b.cluster_id"""

# Each flight appears twice: min-max scaled with a positive point_id, and z-score scaled with the negated point_id.
SCALER_COMPARISON = f"""
WITH RECURSIVE {_RAW_CTES},
raw_starts AS (SELECT cluster_id, {for_each_feature("{f}_min + {f} * ({f}_max - {f}_min) AS {f}")} FROM centers, stats),
starts AS (
    SELECT 1 AS config_id, cluster_id, {for_each_feature(MIN_MAX + " AS {f}")} FROM raw_starts, stats
    UNION ALL SELECT -1, cluster_id, {for_each_feature(Z_SCORE)} FROM raw_starts, stats),
points AS MATERIALIZED (
    SELECT point_id, {for_each_feature(MIN_MAX + " AS {f}")} FROM numbered, stats
    UNION ALL SELECT -point_id, {for_each_feature(Z_SCORE)} FROM numbered, stats),
{fit(200, starts="starts", matching="sign(p.point_id) = c.config_id")},
labels AS ({nearest_center_sql("points", "entered", matching="sign(p.point_id) = c.config_id")})
SELECT a.cluster_id AS minmax_cluster_id, b.cluster_id AS zscore_cluster_id, count(*) AS n
FROM labels a JOIN labels b ON a.point_id = -b.point_id WHERE a.point_id > 0 GROUP BY ALL"""
