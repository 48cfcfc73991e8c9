"""DuckDB reference queries for the plans in ``seeding`` that do not use random sampling."""

from flockwise.plans.common_sql import POINTS, distance, for_each_feature

K_GRID = f"""
WITH {POINTS},
counts AS (SELECT line_id, try_cast(line AS INT) AS k FROM k_lines WHERE regexp_full_match(line, ' *[0-9]+ *'))
SELECT line_id AS config_id, k, (row_number() OVER (PARTITION BY k ORDER BY line_id) - 1)::INT AS restart,
       n / k AS points_per_cluster
FROM counts, (SELECT count(*) AS n FROM points) WHERE k BETWEEN 1 AND n"""

# For each step, the "reach" CTE holds every point's distance to the nearest previously selected center.
FARTHEST_FIRST_SEEDS = f"""
WITH RECURSIVE {POINTS},
reach AS (
    SELECT 0::BIGINT AS cluster_id, point_id, {distance("p", "m")} AS dist
    FROM points p, (SELECT {for_each_feature("avg({f}) AS {f}")} FROM points) m
    UNION ALL
    SELECT r.cluster_id + 1, p.point_id, least(if(r.cluster_id > 0, r.dist, NULL), {distance("p", "chosen")})
    FROM reach r JOIN points p USING (point_id),
         (SELECT * FROM points WHERE point_id = (SELECT arg_min(point_id, (-dist, point_id)) FROM reach)) chosen
    WHERE r.cluster_id < 24)
SELECT cluster_id, arg_min(point_id, (-dist, point_id)) AS point_id, max(dist) AS dist
FROM reach GROUP BY cluster_id HAVING cluster_id = 0 OR max(reach.dist) > 0"""
