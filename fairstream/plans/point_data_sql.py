"""DuckDB SQL reference implementations of the ``point_data`` queries."""

from fairstream.plans.inputs_sql import GROUP_SIZES, PARSED_LINES, POINTS

VALIDATE_POINT_FILES = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (class = 'blank') AS n_blank,
    count(*) FILTER (class = 'ragged') AS n_ragged,
    count(*) FILTER (class = 'bad_number') AS n_bad_number,
    count(*) FILTER (class = 'point' AND grp = 'A') AS n_a,
    count(*) FILTER (class = 'point' AND grp = 'B') AS n_b,
    count(*) FILTER (class = 'point' AND grp NOT IN ('A', 'B')) AS n_other_label
FROM parsed_lines GROUP BY file_name
"""

GROUP_COUNTS = f"""
WITH {POINTS}, sizes AS (SELECT {GROUP_SIZES}, count(*) AS n_points FROM all_points)
SELECT n_a + n_b AS n, n_a, n_b, n_points - n AS n_other,
    (SELECT count(*) FROM labelled_points) - n_points AS n_invalid
FROM sizes
"""

FILTER_GROUP = f"WITH {POINTS} SELECT * FROM all_points WHERE grp = 'A'"

PROJECT_FEATURES = f"WITH {POINTS} SELECT point_id, features FROM all_points"

EXTRACT_GROUP_VECTORS = (
    f"WITH {POINTS} SELECT point_id, features FROM all_points WHERE grp = 'B'"
)

WRITE_POINTS_CSV = f"""
WITH {POINTS}
SELECT array_to_string(list_transform(features, lambda x: printf('%.4f', x)) || [grp], ',') AS line
FROM group_points
"""
