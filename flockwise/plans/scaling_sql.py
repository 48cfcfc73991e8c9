"""DuckDB reference queries for the plans in ``scaling``."""

from flockwise.plans.common_sql import (
    MIN_MAX,
    FITTED_STATS,
    SAVED_STATS,
    VALID_FLIGHTS,
    VECTORS,
    Z_SCORE,
    for_each_feature,
)


def _scaled(formula: str) -> str:
    return for_each_feature(formula + " AS {f}_scaled")


_MONTHLY_CELLS = f"""{VALID_FLIGHTS}, cells AS (
    SELECT date_trunc('month', loaded_at)::DATE AS month_start, feature, x
    FROM valid UNPIVOT (x FOR feature IN ({for_each_feature("{f}")})))"""

SCALE_MINMAX = f"WITH {VALID_FLIGHTS}, {FITTED_STATS} SELECT flight_id, {_scaled(MIN_MAX)} FROM valid, stats"

SCALE_ZSCORE = f"WITH {VALID_FLIGHTS}, {FITTED_STATS} SELECT flight_id, {_scaled(Z_SCORE)} FROM valid, stats"

SCALE_UNIT_STD = f"""
WITH {VALID_FLIGHTS}, {FITTED_STATS}
SELECT flight_id, {_scaled("CASE WHEN {f}_std = 0 THEN 0.0 ELSE {f} / {f}_std END")} FROM valid, stats"""

SCALE_WITH_STATS = f"""
WITH {VALID_FLIGHTS}, {SAVED_STATS} SELECT flight_id, carrier, {_scaled(Z_SCORE)} FROM valid, stats"""

SCALER_FIT_APPLY = f"""
WITH {VALID_FLIGHTS},
stats AS (SELECT {for_each_feature("min({f}) AS {f}_min, max({f}) AS {f}_max")} FROM valid WHERE loaded_at < '2023-07-01')
SELECT flight_id, {_scaled(MIN_MAX)},
       {for_each_feature("coalesce({f} NOT BETWEEN {f}_min AND {f}_max, FALSE)::INT", separator=" + ")} AS n_outside
FROM valid, stats WHERE loaded_at >= '2023-07-01'"""

SCALE_LABELED_VECTORS = f"""
WITH {VECTORS}, cells AS (SELECT vec_id, label, unnest(range(64))::INT AS dim, unnest(v) AS x FROM vectors)
SELECT vec_id, label, dim,
       CASE WHEN min(x) OVER w = max(x) OVER w THEN 0.0 ELSE (x - avg(x) OVER w) / stddev_samp(x) OVER w END AS scaled
FROM cells WINDOW w AS (PARTITION BY dim)"""

SCALER_RANGE_DRIFT = f"""
WITH {_MONTHLY_CELLS}
SELECT month_start, feature, count(*) AS n,
       CASE WHEN isfinite(min_value) THEN count(*) FILTER (x < min_value) END AS n_below,
       CASE WHEN isfinite(max_value) THEN count(*) FILTER (x > max_value) END AS n_above,
       CASE WHEN isfinite(mean_value) AND isfinite(std_value) AND std_value <> 0
            THEN (avg(x) - mean_value) / std_value END AS mean_shift
FROM cells LEFT JOIN scaler_stats USING (feature)
GROUP BY month_start, feature, min_value, max_value, mean_value, std_value"""

SCALER_STATS_MERGE = f"""
WITH {_MONTHLY_CELLS}
SELECT m.month_start, feature, count(*) AS n, avg(x) AS mean_value, coalesce(stddev_samp(x), 0) AS std_value,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT DISTINCT month_start FROM cells) m JOIN cells c ON c.month_start <= m.month_start
GROUP BY ALL"""
