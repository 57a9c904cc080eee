"""DuckDB SQL reference implementations of the ``audits`` queries."""

from fairstream.plans.inputs_sql import (
    GROUP_COSTS,
    GROUP_SIZES,
    POINTS,
    center_set_sql,
    nearest_center_sql,
)

_ALL_CENTER_SETS = f"(SELECT * FROM {center_set_sql('*')} WHERE len(center) = 8)"
_ASSIGNED = f"{POINTS}, assigned AS MATERIALIZED {nearest_center_sql('group_points', center_set_sql('layout_12'))}"
_AXES = f"""{_ASSIGNED},
axes AS (
    SELECT *, generate_subscripts(features, 1)::INT - 1 AS dim, unnest(features) AS x FROM assigned
)"""

ASSIGN_NEAREST_CENTER = f"""
WITH {POINTS}
SELECT point_id, grp, cluster_no, dist2 FROM {nearest_center_sql("all_points", center_set_sql("layout_200"))}
"""

STANDARD_OBJECTIVE = f"""
WITH {POINTS}, sets AS (SELECT model, count(*)::INT AS k FROM {_ALL_CENTER_SETS} GROUP BY model)
SELECT model AS set_name, k, count(dist2) AS n, avg(dist2) AS delta
FROM sets LEFT JOIN {nearest_center_sql("all_points", _ALL_CENTER_SETS)} USING (model)
GROUP BY model, k
"""

FAIR_OBJECTIVE = f"""
WITH {POINTS}, sets AS (SELECT DISTINCT model FROM {_ALL_CENTER_SETS})
SELECT model AS set_name, {GROUP_COSTS}
FROM sets LEFT JOIN {nearest_center_sql("group_points", _ALL_CENTER_SETS)} USING (model)
GROUP BY model
"""

CLUSTER_COMPOSITION = f"""
WITH {_ASSIGNED}
SELECT cluster_no, {GROUP_SIZES}, least(n_a, n_b) / nullif(greatest(n_a, n_b), 0) AS balance
FROM {center_set_sql("layout_12")} LEFT JOIN assigned USING (cluster_no)
GROUP BY cluster_no
"""

CLUSTER_GROUP_STATS = f"""
WITH {_AXES}
SELECT cluster_no, grp, dim, count(*) AS n, sum(x) AS coord_sum,
    sum(list_dot_product(features, features)) AS sum_sq
FROM axes GROUP BY ALL
"""

FAIR_CLUSTER_GEOMETRY = f"""
WITH {_AXES},
grid AS (
    SELECT cluster_no, generate_subscripts(center, 1)::INT - 1 AS dim, unnest(center) AS coord
    FROM {center_set_sql("layout_12")}
),
cells AS (
    SELECT cluster_no, dim, {GROUP_SIZES},
        coalesce(avg(x) FILTER (grp = 'A'), coord) AS mean_a,
        coalesce(avg(x) FILTER (grp = 'B'), coord) AS mean_b,
        coalesce(var_pop(x) FILTER (grp = 'A'), 0) AS var_a,
        coalesce(var_pop(x) FILTER (grp = 'B'), 0) AS var_b
    FROM grid LEFT JOIN axes USING (cluster_no, dim)
    GROUP BY cluster_no, dim, coord
)
SELECT cluster_no, dim,
    n_a / greatest(sum(n_a) OVER axis, 1) AS alpha,
    n_b / greatest(sum(n_b) OVER axis, 1) AS beta,
    mean_a, mean_b,
    sqrt(sum((mean_a - mean_b) ** 2) OVER own) AS gap,
    sum(n_a * var_a) OVER own AS scatter_a,
    sum(n_b * var_b) OVER own AS scatter_b
FROM cells
WINDOW axis AS (PARTITION BY dim), own AS (PARTITION BY cluster_no)
"""

FAIRNESS_BY_SITE = f"""
WITH {_ASSIGNED}
SELECT site_id, {GROUP_SIZES}, {GROUP_COSTS}, if(cost_b > cost_a, 'B', 'A') AS worse_grp
FROM assigned WHERE site_id IS NOT NULL GROUP BY site_id
"""

COST_BY_LABEL = f"""
WITH {POINTS}, assigned AS MATERIALIZED {nearest_center_sql("all_points", center_set_sql("layout_12"))}
SELECT grp, count(*) AS n, avg(dist2) AS cost,
    avg(dist2) / (SELECT nullif(avg(dist2), 0) FROM assigned) AS cost_ratio
FROM assigned WHERE grp IS NOT NULL GROUP BY grp
"""

WORST_SERVED_POINTS = f"""
WITH {_ASSIGNED}
SELECT cluster_no, grp,
    (row_number() OVER (PARTITION BY cluster_no, grp ORDER BY dist2 DESC, point_id))::INT AS place,
    point_id, dist2
FROM assigned QUALIFY place <= 10
"""
