"""DuckDB reference queries for the exact plans in ``selection``."""

from flockwise.plans.common_sql import (
    ASSIGNED,
    MEANS,
    POINTS,
    SWEEP_CENTERS,
    distance,
    for_each_feature,
    fit,
    nearest_center_sql,
)

_BASE_CTES = f"{POINTS}, {SWEEP_CENTERS}, {ASSIGNED}, {MEANS}"
_SWEEP_CTES = f"RECURSIVE {POINTS}, {SWEEP_CENTERS}, {fit(100)}, assigned AS ({nearest_center_sql('points', 'fitted')})"

_COSTS = """
costs AS (
    SELECT config_id, k, count(*) AS n, sum(dist) AS sum_dist, sum(dist * dist) AS sse
    FROM assigned JOIN configs USING (config_id) GROUP BY ALL),
winners AS (
    SELECT k, min(config_id) AS config_id FROM costs c
    WHERE sum_dist <= (1 + 1e-9) * (SELECT min(sum_dist) FROM costs WHERE k = c.k) GROUP BY k)"""

_SPREADS = f"""
spreads AS (
    SELECT m.*, avg({distance("a", "m")}) AS spread, avg({distance("a", "m")} ** 2) AS variance
    FROM means m JOIN assigned a USING (config_id, cluster_id) GROUP BY ALL)"""

COST_BY_K = f"WITH {_BASE_CTES}, {_COSTS} SELECT *, config_id IN (SELECT config_id FROM winners) AS is_best FROM costs"

ELBOW_CHOICE = f"""
WITH {_SWEEP_CTES}, {_COSTS},
curve AS (
    SELECT k, count(*)::INT AS restarts, min(sum_dist) AS best_cost, max(sum_dist) AS worst_cost FROM costs GROUP BY k),
ends AS (SELECT min(k) AS k0, max(k) AS k1, arg_min(best_cost, k) AS c0, arg_max(best_cost, k) AS c1 FROM curve),
depths AS (
    SELECT curve.*, CASE WHEN k IN (k0, k1) THEN 0 ELSE c0 + (c1 - c0) * (k - k0) / (k1 - k0) - best_cost END AS depth
    FROM curve, ends)
SELECT * EXCLUDE (depth), row_number() OVER (ORDER BY depth DESC, k) = 1 AS is_elbow FROM depths"""

BEST_RESTART_LABELS = f"""
WITH {_SWEEP_CTES}, {_COSTS} SELECT k, point_id, config_id, cluster_id, dist FROM assigned JOIN winners USING (config_id)"""

HOLDOUT_COST_BY_K = f"""
WITH RECURSIVE {POINTS}, {SWEEP_CENTERS}, train AS (SELECT * FROM points WHERE day(loaded_at) < 25), {fit(100, "train")}
SELECT config_id, k, count(*) FILTER (day(loaded_at) < 25) AS n_train, count(*) FILTER (day(loaded_at) >= 25) AS n_test,
       avg(dist) FILTER (day(loaded_at) < 25) AS train_mean_dist,
       avg(dist) FILTER (day(loaded_at) >= 25) AS test_mean_dist
FROM ({nearest_center_sql("points", "fitted")}) JOIN points USING (point_id) JOIN configs USING (config_id)
GROUP BY ALL"""

SILHOUETTE_BY_CONFIG = f"""
WITH {_BASE_CTES}, {_SPREADS},
sides AS (
    SELECT config_id, point_id, p.cluster_id,
           max(({distance("p", "s")} ** 2 + variance) * n / nullif(n - 1, 0)) FILTER (s.cluster_id = p.cluster_id) AS a,
           min({distance("p", "s")} ** 2 + variance) FILTER (s.cluster_id <> p.cluster_id) AS b
    FROM assigned p JOIN spreads s USING (config_id) GROUP BY ALL)
SELECT config_id, k, count(DISTINCT cluster_id)::INT AS k_effective,
       CASE WHEN k_effective > 1 THEN avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) END AS silhouette
FROM sides JOIN configs USING (config_id) GROUP BY config_id, k"""

SEPARATION_SCORES = f"""
WITH {_BASE_CTES}, {_SPREADS},
overall AS (SELECT {for_each_feature("avg({f}) AS {f}")} FROM points),
sums AS (
    SELECT config_id, count(*)::INT AS m, sum(n) AS total, sum(n * variance) AS within_ss,
           CASE WHEN m = 1 THEN 0.0 ELSE sum(n * {distance("s", "o")} ** 2) END AS between_ss
    FROM spreads s, overall o GROUP BY config_id),
worst AS (
    SELECT config_id, i.cluster_id, max((i.spread + j.spread) / {distance("i", "j")}) AS ratio
    FROM spreads i JOIN spreads j USING (config_id) WHERE i.cluster_id <> j.cluster_id GROUP BY ALL)
SELECT config_id, k, m AS k_effective, within_ss, between_ss,
       (between_ss / nullif(m - 1, 0)) / nullif(within_ss / nullif(total - m, 0), 0) AS calinski_harabasz,
       (SELECT avg(ratio) FROM worst WHERE config_id = sums.config_id) AS davies_bouldin
FROM sums JOIN configs USING (config_id)"""

RESTART_AGREEMENT = f"""
WITH {_SWEEP_CTES},
labels AS (SELECT * FROM ({nearest_center_sql("points", "entered")}) JOIN configs USING (config_id)),
cells AS (
    SELECT a.config_id AS config_a, b.config_id AS config_b, k, grouping(a.cluster_id, b.cluster_id) AS level,
           count(*) * (count(*) - 1) / 2 AS pairs
    FROM labels a JOIN labels b USING (k, point_id) WHERE a.config_id < b.config_id
    GROUP BY config_a, config_b, k, CUBE (a.cluster_id, b.cluster_id)),
counts AS (
    SELECT config_a, config_b, k, sum(pairs) FILTER (level = 0) AS observed,
           sum(pairs) FILTER (level = 1) * sum(pairs) FILTER (level = 2)
               / nullif(sum(pairs) FILTER (level = 3), 0) AS expected,
           sum(pairs) FILTER (level IN (1, 2)) / 2 AS highest
    FROM cells GROUP BY ALL)
SELECT config_a, config_b, k, coalesce((observed - expected) / nullif(highest - expected, 0), 1) AS ari FROM counts"""
