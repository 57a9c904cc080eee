"""DuckDB SQL fragments shared by the reference queries.

The constants and functions provide CTEs, subqueries and aggregate expressions. They favour
readability over performance, and share no logic with the Spark operators they are compared with.
"""

_NUMBER = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
_PADDING = "' ' || chr(9)"

POINTS = """
all_points AS MATERIALIZED (
    SELECT * FROM labelled_points
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
),
group_points AS MATERIALIZED (SELECT * FROM all_points WHERE grp IN ('A', 'B'))"""

PARSED_LINES = f"""
split_lines AS (
    SELECT line_id, file_name, string_split(trim(coalesce(line, ''), {_PADDING}), ',') AS fields
    FROM point_lines
),
parsed_lines AS MATERIALIZED (
    SELECT line_id, file_name, fields[3] AS grp,
        list_transform(fields[1:2], lambda f: CASE WHEN regexp_full_match(f, '{_NUMBER}')
            THEN try_cast(trim(f, {_PADDING}) AS DOUBLE) END) AS features,
        CASE
            WHEN fields = [''] THEN 'blank'
            WHEN len(fields) <> 3 THEN 'ragged'
            WHEN isfinite(features[1]) AND isfinite(features[2]) THEN 'point'
            ELSE 'bad_number'
        END AS class
    FROM split_lines
)"""

ITEMS = rf"""
items AS MATERIALIZED (
    SELECT msg_id, feed, batch_time, sent_at, try_cast(trim(line, {_PADDING}) AS BIGINT) AS item
    FROM stream_lines
    WHERE regexp_full_match(line, '[ \t]*[+-]?[0-9]+[ \t]*') AND item IS NOT NULL
),
counts AS MATERIALIZED (SELECT feed, item, count(*) AS freq FROM items GROUP BY ALL)"""

WORDS = """
words AS (SELECT line_id, file_name, unnest(string_split(line, ' ')) AS word FROM text_lines)"""

# Aggregates over assigned points.
GROUP_SIZES = "count(*) FILTER (grp = 'A') AS n_a, count(*) FILTER (grp = 'B') AS n_b"
GROUP_COSTS = """
    coalesce(avg(dist2) FILTER (grp = 'A'), 0) AS cost_a,
    coalesce(avg(dist2) FILTER (grp = 'B'), 0) AS cost_b,
    greatest(cost_a, cost_b) AS phi"""


def nearest_center_sql(points: str, centers: str, on: str = "true") -> str:
    """Build a subquery assigning each point to its nearest centre per ``model`` of ``centers``."""
    squared_diffs = (
        "list_transform(p.features, lambda x, i: (x - c.center[i]) * (x - c.center[i]))"
    )
    return f"""(
        SELECT p.*, c.model, c.cluster_no, list_sum({squared_diffs}) AS dist2
        FROM (SELECT *, row_number() OVER () AS point_no FROM {points}) p JOIN {centers} c ON {on}
        QUALIFY row_number() OVER (PARTITION BY c.model, point_no ORDER BY dist2, c.cluster_no) = 1
    )"""


def center_set_sql(pattern: str) -> str:
    """Build a subquery of the centre sets whose name matches the glob, one ``model`` per set."""
    return f"""(
        SELECT set_name AS model, cluster_no, center FROM center_sets WHERE set_name GLOB '{pattern}'
    )"""


def sketch_shape_sql(hash_set: str, depth: int, width: int) -> str:
    """Build a subquery for one sketch shape, with the schema that ``estimates`` expects."""
    return f"(SELECT 0 AS shape, '{hash_set}' AS hash_set, {depth} AS depth, {width} AS width)"


def placed(items: str, shapes: str) -> str:
    """Build a subquery hashing each item to its two cells and its sign, per sketch shape and row."""

    def hash_sql(prefix: str) -> str:
        return f"((({prefix}_a::HUGEINT * item + {prefix}_b) % prime + prime) % prime % width)::INT"

    return f"""(
        SELECT i.*, shape, row_no, {hash_sql("cm")} AS cm_cell, {hash_sql("cs")} AS cs_cell,
            CASE WHEN {hash_sql("sign")} % 2 = 0 THEN 1 ELSE -1 END AS sign
        FROM {items} i, {shapes} s JOIN hash_rows h ON s.hash_set = h.hash_set AND row_no < depth
    )"""


def estimates(shapes: str, counts: str = "counts") -> str:
    """Build CTEs for sketch cells (``cm``, ``cs``) and per-shape item estimates (``estimated``)."""
    return f"""
placed AS MATERIALIZED {placed(counts, shapes)},
cm AS (SELECT shape, feed, row_no, cm_cell, sum(freq)::BIGINT AS cm FROM placed GROUP BY ALL),
cs AS (
    SELECT shape, feed, row_no, cs_cell, sum(sign * freq)::BIGINT AS cs FROM placed GROUP BY ALL
),
verdicts AS (
    SELECT shape, feed, item, freq,
        min(cm) AS cm_estimate, median((sign * cs)::DOUBLE) AS cs_estimate
    FROM placed
    JOIN cm USING (shape, feed, row_no, cm_cell)
    JOIN cs USING (shape, feed, row_no, cs_cell)
    GROUP BY ALL
),
estimated AS (
    SELECT *, rank() OVER (PARTITION BY shape, feed ORDER BY freq DESC) AS place,
        abs(freq - cm_estimate) / freq AS cm_miss, abs(freq - cs_estimate) / freq AS cs_miss
    FROM verdicts
)"""
