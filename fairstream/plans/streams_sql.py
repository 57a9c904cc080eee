"""DuckDB reference SQL for the final results of the exact ``streams`` queries."""

from fairstream.plans.inputs_sql import (
    GROUP_COSTS,
    GROUP_SIZES,
    ITEMS,
    PARSED_LINES,
    POINTS,
    WORDS,
    center_set_sql,
    estimates,
    nearest_center_sql,
    sketch_shape_sql,
)
from fairstream.plans.training_sql import UNNESTED_CENTER, history, initial_models_sql

_SHAPE = sketch_shape_sql("main", 5, 64)

_GRID = f"""{ITEMS}, {estimates(_SHAPE)},
grid AS (
    SELECT feed, r::INT AS row_no, c::INT AS cell_no, c AS cm_cell, c AS cs_cell
    FROM (SELECT DISTINCT feed FROM counts), range(5) AS depth (r), range(64) AS width (c)
)"""

_ADMITTED = f"""{ITEMS},
batches AS (
    SELECT feed, batch_time, count(*) AS n,
        (sum(n) OVER (PARTITION BY feed ORDER BY batch_time))::BIGINT AS running_total,
        ceil(0.6 * (sum(n) OVER (PARTITION BY feed))::BIGINT)::BIGINT AS threshold
    FROM items GROUP BY feed, batch_time
    QUALIFY running_total - n < threshold
),
admitted AS MATERIALIZED (
    SELECT feed, item, count(*) AS freq
    FROM items JOIN batches USING (feed, batch_time) GROUP BY ALL
)"""

READ_ITEM_STREAM = f"WITH {ITEMS} SELECT msg_id, feed, batch_time, item FROM items"

STREAM_ITEM_COUNTS = f"WITH {ITEMS} SELECT * FROM counts"

STREAM_DISTINCT_ITEMS = f"WITH {ITEMS} SELECT feed, item FROM counts"

STREAM_DISTINCT_GROWTH = f"""
WITH {ITEMS},
sightings AS (
    SELECT DISTINCT feed, item, batch_time, min(batch_time) OVER (PARTITION BY feed, item) AS debut
    FROM items
)
SELECT feed, batch_time, count(*) AS n_distinct, count(*) FILTER (batch_time = debut) AS n_new,
    (sum(n_new) OVER (PARTITION BY feed ORDER BY batch_time))::BIGINT AS n_seen
FROM sightings GROUP BY feed, batch_time
"""

STREAM_REDELIVERY_COUNTS = f"""
WITH {ITEMS}
SELECT feed, item, count(DISTINCT msg_id) AS n_messages, count(*) - n_messages AS n_repeats
FROM items GROUP BY feed, item
"""

STREAM_COUNT_MIN = f"""
WITH {_GRID}
SELECT feed, row_no, cell_no, coalesce(cm, 0) AS counter
FROM grid LEFT JOIN cm USING (feed, row_no, cm_cell)
"""

STREAM_COUNT_SKETCH = f"""
WITH {_GRID}
SELECT feed, row_no, cell_no, coalesce(cs, 0) AS counter
FROM grid LEFT JOIN cs USING (feed, row_no, cs_cell)
"""

STREAM_RUNNING_HEAVY_HITTERS = f"""
WITH {ITEMS},
so_far AS (
    SELECT b.feed, b.batch_time, item, count(*) AS freq
    FROM (SELECT DISTINCT feed, batch_time FROM items) b
    JOIN items i ON i.feed = b.feed AND i.batch_time <= b.batch_time
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY feed, batch_time ORDER BY freq DESC))::INT AS place
FROM so_far QUALIFY place <= 10
"""

STREAM_WINDOWED_HEAVY_HITTERS = f"""
WITH {ITEMS},
windows AS (
    SELECT feed, time_bucket(INTERVAL 5 MINUTE, sent_at) - to_minutes(back) AS window_start,
        item, count(*) AS freq
    FROM items, unnest([0, 5]) AS offsets (back)
    WHERE sent_at IS NOT NULL GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY feed, window_start ORDER BY freq DESC))::INT AS place
FROM windows QUALIFY place <= 10
"""

STREAM_THRESHOLD = f"""
WITH {_ADMITTED}
SELECT feed, threshold, count(*) AS n_batches, max(batch_time) AS last_batch_time,
    max(running_total) AS n_processed
FROM batches GROUP BY ALL
"""

STREAM_BATCH_SIZES = (
    f"WITH {_ADMITTED} SELECT feed, batch_time, n, running_total FROM batches"
)

STREAM_DISTINCT_SUMMARY = f"""
WITH {_ADMITTED}
SELECT feed, sum(freq)::BIGINT AS n_processed, count(*) AS n_distinct, max(item) AS max_item
FROM admitted GROUP BY feed
"""

STREAM_HEAVY_HITTERS = f"""
WITH {_ADMITTED}, {estimates(_SHAPE, "admitted")}
SELECT feed, sum(freq)::BIGINT AS n_processed, count(*) AS n_distinct,
    count(*) FILTER (place <= 10) AS n_heavy,
    avg(cm_miss) FILTER (place <= 10) AS cm_error,
    avg(cs_miss) FILTER (place <= 10) AS cs_error
FROM estimated GROUP BY feed
"""

STREAM_HEAVY_HITTER_LIST = f"""
WITH {_ADMITTED}, {estimates(_SHAPE, "admitted")}
SELECT feed, item, (row_number() OVER (PARTITION BY feed ORDER BY item))::INT AS list_no,
    freq, cm_estimate
FROM estimated WHERE place <= 10
"""

STREAM_WORD_COUNT = f"""
WITH {WORDS}
SELECT word, count(*) AS freq, count(DISTINCT line_id) AS n_docs FROM words GROUP BY word
"""

STREAM_ASSIGN_POINTS = f"""
WITH {PARSED_LINES}, positions AS (SELECT * FROM parsed_lines WHERE class = 'point')
SELECT line_id, grp, cluster_no, dist2 FROM {nearest_center_sql("positions", center_set_sql("map_4"))}
"""

STREAM_FAIRNESS_MONITOR = f"""
WITH {POINTS}
SELECT observed_at::DATE AS observed_day, {GROUP_SIZES}, {GROUP_COSTS}
FROM {nearest_center_sql("group_points", center_set_sql("layout_12"))}
WHERE observed_at IS NOT NULL GROUP BY observed_day
"""

STREAM_FAIR_REFRESH = f"""
WITH RECURSIVE {POINTS},
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY load_date) AS delivery FROM group_points
),
{
    history(
        "numbered",
        initial_models_sql("start_4", "fair"),
        steps="(SELECT max(delivery) FROM numbered)",
        on="p.delivery = c.step_no + 1",
    )
},
steps AS MATERIALIZED (SELECT step_no AS model, cluster_no, center FROM history),
scores AS MATERIALIZED (
    SELECT load_date, delivery, model, {GROUP_COSTS}
    FROM {nearest_center_sql("numbered", "steps", on="c.model BETWEEN p.delivery - 1 AND p.delivery")}
    GROUP BY load_date, delivery, model
)
SELECT load_date, cluster_no, {UNNESTED_CENTER}, earlier.phi AS phi_before, later.phi AS phi_after
FROM scores earlier JOIN scores later USING (load_date) JOIN steps ON steps.model = later.model
WHERE earlier.model < later.model
"""
