"""DuckDB SQL reference implementations of the ``frequencies`` queries."""

from fairstream.plans.inputs_sql import ITEMS, estimates, placed, sketch_shape_sql

_MAIN = sketch_shape_sql("main", 5, 1024)
_WIDE = sketch_shape_sql("wide", 5, 4096)

_ERRORS = """
errors AS (
    SELECT shape, feed, 'count_min' AS sketch, avg(cm_miss) AS error
    FROM estimated WHERE place <= 10 GROUP BY ALL
    UNION ALL
    SELECT shape, feed, 'count_sketch', avg(cs_miss) FROM estimated WHERE place <= 10 GROUP BY ALL
)"""

HEAVY_HITTERS = f"""
WITH {ITEMS}
SELECT item, count(*) AS freq, (rank() OVER (ORDER BY freq DESC))::INT AS place
FROM items GROUP BY item QUALIFY place <= 100
"""

HEAVY_HITTER_REPORT = f"""
WITH {ITEMS}, {estimates(sketch_shape_sql("main", 5, 64))}
SELECT feed, item, (row_number() OVER (PARTITION BY feed ORDER BY item))::INT AS list_no,
    freq, cm_estimate
FROM estimated WHERE place <= 10
"""

HEAVY_CHANGERS = f"""
WITH {ITEMS},
span AS (SELECT min(epoch_us(batch_time)) + max(epoch_us(batch_time)) AS ends FROM stream_lines),
changes AS MATERIALIZED (
    SELECT feed, item,
        count(*) FILTER (2 * epoch_us(batch_time) <= ends) AS freq_before,
        count(*) FILTER (2 * epoch_us(batch_time) > ends) AS freq_after,
        freq_after - freq_before AS freq
    FROM items, span GROUP BY feed, item
),
{estimates(_MAIN, "changes")}
SELECT feed, item, freq_before, freq_after, freq AS freq_change, cs_estimate AS change_estimate
FROM changes JOIN verdicts USING (feed, item, freq)
WHERE freq <> 0
QUALIFY rank() OVER (PARTITION BY feed ORDER BY abs(freq) DESC) <= 10
"""

HASH_COLLISION_AUDIT = f"""
WITH {ITEMS}, residues AS (SELECT *, ((item % 8191 + 8191) % 8191)::INT AS residue FROM counts)
SELECT *, count(*) OVER alike - 1 AS n_colliding,
    (sum(freq) OVER alike - freq)::BIGINT AS colliding_freq, colliding_freq / freq AS error_floor
FROM residues
WINDOW alike AS (PARTITION BY feed, residue)
QUALIFY rank() OVER (PARTITION BY feed ORDER BY freq DESC) <= 10
"""

COUNT_MIN_ESTIMATE = f"""
WITH {ITEMS}, {estimates(_MAIN)}
SELECT lookup_id, feed, item, min(coalesce(cm, 0)) FILTER (item IS NOT NULL) AS estimate
FROM {placed("item_lookups", _MAIN)} LEFT JOIN cm USING (feed, row_no, cm_cell)
GROUP BY ALL
"""

COUNT_SKETCH_ESTIMATE = f"""
WITH {ITEMS}, shapes AS {sketch_shape_sql("main", 4, 1024)}, {estimates("shapes")}
SELECT lookup_id, feed, item,
    median(coalesce(sign * cs, 0)::DOUBLE) FILTER (item IS NOT NULL) AS estimate
FROM {placed("item_lookups", "shapes")} LEFT JOIN cs USING (feed, row_no, cs_cell)
GROUP BY ALL
"""

COUNT_MIN_RANGE_ESTIMATE = f"""
WITH {ITEMS},
cells AS (
    SELECT feed, batch_time, row_no, cm_cell, count(*) AS counter
    FROM {placed("items", _MAIN)} GROUP BY ALL
),
in_range AS (
    SELECT lookup_id, item, row_no, coalesce(sum(counter) FILTER (
        coalesce(from_time <= batch_time, true) AND coalesce(batch_time < to_time, true)
    ), 0)::BIGINT AS counter
    FROM {placed("item_lookups", _MAIN)} LEFT JOIN cells USING (feed, row_no, cm_cell)
    GROUP BY ALL
)
SELECT lookup_id, min(counter) FILTER (item IS NOT NULL) AS estimate FROM in_range GROUP BY ALL
"""

SKETCH_MERGE = f"""
WITH {ITEMS}, {estimates(_MAIN)}
SELECT r::INT AS row_no, c::INT AS cell_no,
    (SELECT coalesce(sum(cm), 0)::BIGINT FROM cm WHERE row_no = r AND cm_cell = c) AS cm_counter,
    (SELECT coalesce(sum(cs), 0)::BIGINT FROM cs WHERE row_no = r AND cs_cell = c) AS cs_counter
FROM range(5) AS sketch_rows (r), range(1024) AS sketch_cells (c)
"""

SKETCH_JOIN_SIZE = f"""
WITH {ITEMS}, {estimates(_WIDE)},
feeds AS (SELECT DISTINCT feed FROM counts),
pairs AS (
    SELECT x.feed AS feed_1, y.feed AS feed_2, row_no
    FROM feeds x JOIN feeds y ON x.feed <= y.feed, range(5) AS sketch_rows (row_no)
),
exact AS (
    SELECT x.feed AS feed_1, y.feed AS feed_2, sum(x.freq * y.freq) AS exact_product
    FROM counts x JOIN counts y USING (item) GROUP BY ALL
),
cm_products AS (
    SELECT x.feed AS feed_1, y.feed AS feed_2, row_no, sum(x.cm * y.cm) AS cm_product
    FROM cm x JOIN cm y USING (row_no, cm_cell) GROUP BY ALL
),
cs_products AS (
    SELECT x.feed AS feed_1, y.feed AS feed_2, row_no, sum(x.cs * y.cs) AS cs_product
    FROM cs x JOIN cs y USING (row_no, cs_cell) GROUP BY ALL
)
SELECT feed_1, feed_2, max(coalesce(exact_product, 0))::DECIMAL(38, 0) AS exact_size,
    min(coalesce(cm_product, 0))::DECIMAL(38, 0) AS cm_size,
    quantile_disc(coalesce(cs_product, 0), 0.5)::DECIMAL(38, 0) AS cs_size
FROM pairs
LEFT JOIN exact USING (feed_1, feed_2)
LEFT JOIN cm_products USING (feed_1, feed_2, row_no)
LEFT JOIN cs_products USING (feed_1, feed_2, row_no)
GROUP BY ALL
"""

SKETCH_ERROR = f"""
WITH {ITEMS},
shapes AS (
    SELECT config_name AS shape, hash_set, sketch_depth AS depth, sketch_width AS width, top_k
    FROM sketch_configs
),
{estimates("shapes")}
SELECT shape AS config_name, feed, count(*) AS n_heavy,
    avg(cm_miss) AS cm_error, avg(cs_miss) AS cs_error
FROM estimated JOIN shapes USING (shape) WHERE place <= top_k GROUP BY ALL
"""

SKETCH_ERROR_ACROSS_DRAWS = f"""
WITH {ITEMS},
shapes AS (
    SELECT DISTINCT hash_set AS shape, hash_set, 5 AS depth, 256 AS width
    FROM hash_rows WHERE prime = 8191
),
{estimates("shapes")}, {_ERRORS}
SELECT feed, sketch, count(*)::INT AS n_draws,
    avg(error) AS mean_error, min(error) AS min_error, max(error) AS max_error
FROM errors GROUP BY ALL
"""

SKETCH_ERROR_BY_FREQUENCY = f"""
WITH {ITEMS}, {estimates(_WIDE)}
SELECT feed, rpad('1', length(freq::VARCHAR)::INT, '0')::BIGINT AS band, count(*) AS n_items,
    avg(cm_miss) AS cm_error, avg(cs_miss) AS cs_error
FROM estimated GROUP BY ALL
"""

SKETCH_WIDTH_TUNING = f"""
WITH {ITEMS},
shapes AS (
    SELECT (1 << e)::INT AS shape, 'wide' AS hash_set, 5 AS depth, shape AS width
    FROM range(4, 15) AS exponents (e)
),
{estimates("shapes")}, {_ERRORS}
SELECT feed, sketch,
    min(shape) FILTER (round(error, 9) <= 0.05) AS best_width,
    arg_min(error, shape) FILTER (round(error, 9) <= 0.05) AS mean_error
FROM errors GROUP BY ALL
"""

SKETCH_TOP_K_RECALL = f"""
WITH {ITEMS},
shapes AS (SELECT unnest(['main', 'wide']) AS shape, shape AS hash_set, 5 AS depth, 1024 AS width),
{estimates("shapes")},
guesses AS (
    SELECT shape, feed, place, 'count_min' AS sketch, cm_estimate AS estimate FROM estimated
    UNION ALL
    SELECT shape, feed, place, 'count_sketch', cs_estimate FROM estimated
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY shape, feed, sketch ORDER BY estimate DESC) AS guessed
    FROM guesses
)
SELECT feed, shape AS hash_set, sketch,
    count(*) FILTER (place <= 10) AS n_true,
    count(*) FILTER (guessed <= 10) AS n_reported,
    count(*) FILTER (place <= 10 AND guessed <= 10) AS n_both,
    n_both / n_reported AS top_precision, n_both / n_true AS top_recall
FROM ranked GROUP BY feed, shape, sketch
"""
