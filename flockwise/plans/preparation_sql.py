"""DuckDB reference queries for the plans in ``preparation``."""

from flockwise.flights import FEATURE_HEADERS
from flockwise.plans.common_sql import POINTS, TYPED_FLIGHTS, for_each_feature, number

SELECT_FEATURES = (
    f"SELECT flight_id, {for_each_feature('{f} AS {f}', FEATURE_HEADERS)} FROM flights"
)

CAST_FEATURES = f"""
WITH {TYPED_FLIGHTS}
SELECT flight_id, {for_each_feature("{f}")}, {for_each_feature("({f} IS NULL)::INT", separator=" + ")} AS n_bad,
       CASE {for_each_feature("WHEN {f} IS NULL THEN '{f}'", separator=" ")} END AS first_bad
FROM typed"""

ASSEMBLE_FEATURES = f"""
SELECT line_id, len(features)::INT AS width, features
FROM (SELECT line_id, list_transform(string_split(line, ','), lambda cell: {number("cell")}) AS features
      FROM vector_lines)
WHERE list_count(features) = len(features)"""

FEATURE_QUALITY_REPORT = rf"""
WITH cells AS (
    SELECT feature, {number("cell")} AS x, coalesce(regexp_full_match(cell, '[\s\v]*(NA)?[\s\v]*'), TRUE) AS missing
    FROM flights UNPIVOT INCLUDE NULLS (cell FOR feature IN ({for_each_feature("{f}")})))
SELECT feature, count(*) AS n_rows, count(x) AS n_number, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (x IS NULL AND NOT missing) AS n_malformed,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM cells GROUP BY feature"""

ROW_COUNT = f"WITH {POINTS} SELECT count(*) AS n_rows, (SELECT count(*) FROM points) AS n_points FROM flight_points"

SEED_SETS_LOAD = f"""
WITH parsed AS (
    SELECT line_id, try_cast(trim(split_part(line, '@', 1), ' ') AS INT) AS k,
           list_transform(string_split(split_part(line, '@', 2), '~'),
                          lambda piece: list_transform(string_split(piece, ','), lambda cell: {number("cell")})) AS sets
    FROM center_lines WHERE regexp_full_match(line, ' *[0-9]+ *@[^@]*'))
SELECT line_id AS config_id, k, len(sets)::INT AS n_centers, unnest(range(len(sets))) AS cluster_id,
       unnest(sets) AS center
FROM parsed
WHERE k > 0 AND len(list_filter(sets, lambda c: list_count(c) <> len(c) OR len(c) <> len(sets[1]))) = 0"""
