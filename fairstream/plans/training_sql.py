"""DuckDB reference SQL for the ``training`` queries that use fixed initial centres."""

from fairstream.plans.inputs_sql import (
    GROUP_COSTS,
    GROUP_SIZES,
    PARSED_LINES,
    POINTS,
    center_set_sql,
    nearest_center_sql,
)

UNNESTED_CENTER = (
    "generate_subscripts(center, 1)::INT - 1 AS dim, unnest(center) AS coord"
)


def history(
    points: str, initial_models: str, steps: int | str, on: str = "true"
) -> str:
    """Build the recursive ``history`` CTE with each ``model``'s centres at every ``step_no``.

    Each model is trained with its own ``method``. The fair update precomputes the cost comparison
    for all 1023 reachable weights, then runs a binary search over the results.
    """
    return f"""
history (step_no, model, method, cluster_no, center, gamma) AS (
    SELECT 0, model, method, cluster_no, center, NULL::DOUBLE FROM {initial_models}
    UNION ALL (
        WITH previous AS MATERIALIZED (SELECT * FROM history WHERE step_no < {steps}),
        axes AS (
            SELECT model, cluster_no, grp,
                generate_subscripts(features, 1) - 1 AS dim, unnest(features) AS x
            FROM {nearest_center_sql(points, "previous", on)}
        ),
        means AS MATERIALIZED (
            SELECT step_no, model, method, cluster_no, dim, coord, {GROUP_SIZES},
                coalesce(favg(x), coord) AS mean,
                coalesce(favg(x) FILTER (grp = 'A'), coord) AS mean_a,
                coalesce(favg(x) FILTER (grp = 'B'), coord) AS mean_b,
                coalesce(var_pop(x) FILTER (grp = 'A'), 0) AS var_a,
                coalesce(var_pop(x) FILTER (grp = 'B'), 0) AS var_b
            FROM (SELECT *, {UNNESTED_CENTER} FROM previous)
            LEFT JOIN axes USING (model, cluster_no, dim)
            GROUP BY step_no, model, method, cluster_no, dim, coord
        ),
        clusters AS (
            SELECT model, cluster_no, sum(var_a) AS var_a, sum(var_b) AS var_b,
                n_a / greatest(sum(n_a) OVER (PARTITION BY model), 1) AS a,
                n_b / greatest(sum(n_b) OVER (PARTITION BY model), 1) AS b,
                sqrt(sum((mean_a - mean_b) ** 2)) AS gap
            FROM means GROUP BY model, cluster_no, n_a, n_b
        ),
        trials AS MATERIALIZED (
            SELECT *, j / 1024 AS g,
                if(a + b = 0, 0, (1 - g) * b * gap / (g * a + (1 - g) * b)) AS x
            FROM clusters, range(1, 1024) AS weights (j)
        ),
        verdicts AS (
            SELECT model, j,
                sign(sum(a * (var_a + x ** 2)) - sum(b * (var_b + (gap - x) ** 2))) AS verdict
            FROM trials GROUP BY model, j
        ),
        chosen AS (
            SELECT model, list_reduce(
                [512, 256, 128, 64, 32, 16, 8, 4, 2, 1], lambda j, move: j + move * verdicts[j]
            ) AS j
            FROM (SELECT model, list(verdict ORDER BY j) AS verdicts FROM verdicts GROUP BY model)
        )
        SELECT step_no + 1, model, method, cluster_no,
            list(CASE
                WHEN method = 'standard' THEN mean
                WHEN gap = 0 THEN coord
                ELSE ((gap - x) * mean_a + x * mean_b) / gap
            END ORDER BY dim),
            g
        FROM means JOIN trials USING (model, cluster_no) JOIN chosen USING (model, j)
        GROUP BY step_no, model, method, cluster_no, g
    )
)"""


def initial_models_sql(set_name: str, *methods: str) -> str:
    """Build a subquery with one ``model`` per matching centre set and method."""
    return f"""(
        SELECT {{'set_name': model, 'method': method}} AS model, method, cluster_no, center
        FROM {center_set_sql(set_name)}, unnest({list(methods)}) AS methods (method)
    )"""


def _training_sql(
    points: str, initial_models: str, steps: int, on: str = "true"
) -> str:
    """Build the CTEs for the training ``history``, the ``final`` centres and their ``scores``."""
    return f"""{history(points, initial_models, steps, on)},
final AS MATERIALIZED (SELECT * FROM history WHERE step_no = {steps}),
scores AS {_scores_sql(points, "final", on)}"""


def _scores_sql(points: str, centers: str, on: str = "true") -> str:
    return f"""(
        SELECT model, avg(dist2) AS delta, {GROUP_SIZES}, {GROUP_COSTS}
        FROM (SELECT DISTINCT model FROM {centers})
        LEFT JOIN {nearest_center_sql(points, centers, on)} USING (model)
        GROUP BY model
    )"""


_CENTERS_BY_STEP = """
every_step AS MATERIALIZED (
    SELECT {'method': method, 'step_no': step_no} AS model, cluster_no, center FROM history
)"""

FAIR_CENTER_STEP = f"""
WITH RECURSIVE {POINTS}, {_training_sql("group_points", initial_models_sql("layout_12", "fair"), 1)}
SELECT cluster_no, {UNNESTED_CENTER}, gamma FROM final
"""

KMEANS_FAIR = f"""
WITH RECURSIVE {POINTS}, {_training_sql("group_points", initial_models_sql("start_8", "fair"), 10)}
SELECT cluster_no, {UNNESTED_CENTER}, phi FROM final JOIN scores USING (model)
"""

KMEANS_STANDARD = f"""
WITH RECURSIVE {POINTS}, {history("all_points", initial_models_sql("start_8", "standard"), 20)},
settled AS (
    SELECT later.step_no
    FROM history later JOIN history earlier
        ON later.step_no = earlier.step_no + 1 AND later.cluster_no = earlier.cluster_no
    GROUP BY later.step_no
    HAVING max(list_distance(later.center, earlier.center)) <= 0.0001
),
final AS MATERIALIZED (
    SELECT * FROM history WHERE step_no = (SELECT coalesce(min(step_no), 20) FROM settled)
)
SELECT cluster_no, {UNNESTED_CENTER}, step_no AS steps_run, delta
FROM final JOIN {_scores_sql("all_points", "final")} USING (model)
"""

FAIR_KMEANS_EMBEDDINGS = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS features, if(label < 2, 'B', 'A') AS grp
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
lowest AS (
    SELECT 0 AS model, 'fair' AS method, features AS center,
        (row_number() OVER (ORDER BY vec_id))::INT - 1 AS cluster_no
    FROM vectors QUALIFY cluster_no < 4
),
{_training_sql("vectors", "lowest", 3)}
SELECT cluster_no, {UNNESTED_CENTER}, phi FROM final JOIN scores USING (model)
"""

FAIR_TRAINING_RESUME = f"""
WITH RECURSIVE {PARSED_LINES},
positions AS MATERIALIZED (SELECT * FROM parsed_lines WHERE class = 'point' AND grp IN ('A', 'B')),
{history("positions", initial_models_sql("map_4", "fair"), 6)}, {_CENTERS_BY_STEP}
SELECT model.step_no, cluster_no, center[1] AS x, center[2] AS y, phi
FROM every_step JOIN {_scores_sql("positions", "every_step")} USING (model)
"""

FAIR_BEST_OF_RESTARTS = f"""
WITH RECURSIVE {POINTS}, {_training_sql("group_points", initial_models_sql("retry_*", "fair"), 5)}
SELECT model.set_name, cost_a, cost_b, phi, phi <= 1.000001 * min(phi) OVER () AS is_best
FROM scores
"""

FAIR_KMEANS_PER_SITE = f"""
WITH RECURSIVE {POINTS},
site_starts AS (
    SELECT site_id AS model, method, cluster_no, center
    FROM (SELECT DISTINCT site_id FROM group_points), {initial_models_sql("start_4", "fair")}
    WHERE site_id IS NOT NULL
),
{_training_sql("group_points", "site_starts", 3, on="p.site_id = c.model")}
SELECT model AS site_id, cluster_no, {UNNESTED_CENTER}, phi FROM final JOIN scores USING (model)
"""

TRAINING_COST_TRACE = f"""
WITH RECURSIVE {POINTS},
{history("group_points", initial_models_sql("start_4", "standard", "fair"), 8)}, {_CENTERS_BY_STEP}
SELECT model.method, model.step_no, delta, cost_a, cost_b, phi
FROM {_scores_sql("group_points", "every_step")}
"""

PRICE_OF_FAIRNESS_BY_K = f"""
WITH RECURSIVE {POINTS}, {_training_sql("group_points", initial_models_sql("start_*", "standard", "fair"), 5)},
runs AS (SELECT model.set_name, model.method, delta, phi FROM scores),
sizes AS (SELECT set_name, count(*)::INT AS k FROM center_sets GROUP BY set_name)
SELECT set_name, k, s.delta AS standard_delta, s.phi AS standard_phi,
    f.delta AS fair_delta, f.phi AS fair_phi, f.delta / nullif(s.delta, 0) AS price
FROM runs s JOIN runs f USING (set_name) JOIN sizes USING (set_name)
WHERE s.method = 'standard' AND f.method = 'fair'
"""

HOLDOUT_FAIRNESS = f"""
WITH RECURSIVE {POINTS},
aged AS (SELECT *, dense_rank() OVER (ORDER BY load_date DESC) AS age FROM group_points),
earlier AS MATERIALIZED (SELECT * FROM aged WHERE age > 2),
latest AS (SELECT * FROM aged WHERE age <= 2),
{_training_sql("earlier", initial_models_sql("start_8", "standard", "fair"), 5)}
SELECT model.method, 'train' AS subset, n_a, n_b, cost_a, cost_b, phi FROM scores
UNION ALL
SELECT model.method, 'test', n_a, n_b, cost_a, cost_b, phi FROM {_scores_sql("latest", "final")}
"""

CLUSTER_MIGRATION = f"""
WITH RECURSIVE {POINTS}, {_training_sql("group_points", initial_models_sql("start_8", "standard", "fair"), 5)},
moves AS (
    SELECT grp, max(cluster_no) FILTER (model.method = 'standard') AS standard_cluster,
        max(cluster_no) FILTER (model.method = 'fair') AS fair_cluster
    FROM {nearest_center_sql("group_points", "final")} GROUP BY point_id, grp
)
SELECT *, count(*) AS n FROM moves GROUP BY ALL
"""
