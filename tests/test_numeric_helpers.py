"""Properties of the NumPy helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from fairstream.functions.batches import coalesce_batches, factorize_groups
from fairstream.functions.formatting import format_fixed
from fairstream.functions.geometry import NearestCenter
from fairstream.functions.hashing import (
    COUNT_SKETCH,
    LARGE_PRIME,
    SMALL_PRIME,
    SketchSpec,
)
from fairstream.functions.moments import (
    Moments,
    fair_step,
    lloyd_centers,
    sum_by_cluster,
)
from fairstream.functions.vectors import OTHER, A, B
from tests import brute_force

no_deadline = settings(deadline=None, database=None)


def grid_points(most: int):
    """Points on a small grid, among which ties and repeats are common."""
    return arrays(
        float, st.tuples(st.integers(1, most), st.just(3)), elements=st.integers(-3, 3)
    )


def compute_moments(centers, a=(), b=(), other=()) -> Moments:
    centers = np.array(centers, dtype=float)
    coords = np.array([*a, *b, *other], dtype=float).reshape(-1, centers.shape[1]).T
    groups = np.repeat([A, B, OTHER], [len(a), len(b), len(other)])
    clusters, offsets = NearestCenter(centers)(coords)
    return Moments(centers, sum_by_cluster(offsets, clusters, groups, len(centers)))


@no_deadline
@given(
    grid_points(40),
    grid_points(300),
    st.sampled_from([0, 1e9]),
    st.sampled_from([1, 0.1]),
)
def test_nearest_center_equals_the_first_smallest_direct_distance(
    points, centers, origin, unit
):
    points = origin + unit * points
    centers = origin + unit * centers
    clusters, offsets = NearestCenter(centers)(points.T)
    assert (
        clusters == brute_force.squared_distances(points, centers).argmin(axis=1)
    ).all()
    assert (offsets.T == points - centers[clusters]).all()


def test_a_remote_center_does_not_blur_close_calls():
    points = np.random.default_rng(0).normal(size=(5000, 2)) * 1e-3
    centers = np.vstack([points[:300], [[1e12, -1e12]]])
    clusters, _ = NearestCenter(centers)(points.T)
    assert (
        clusters == brute_force.squared_distances(points, centers).argmin(axis=1)
    ).all()


@pytest.mark.parametrize(
    ("start", "a", "b", "centers", "gamma"),
    [
        pytest.param(
            [[1, 0]], [[0, 0]] * 3, [[4, 0]], [[2, 0]], 512, id="equal costs stop"
        ),
        pytest.param(
            [[1, 0]],
            [[-1, 0], [1, 0]],
            [[3, 0]],
            [[1.3330078125, 0]],
            569,
            id="ten evaluations",
        ),
        pytest.param(
            [[1, 0], [99, 99]],
            [[0, 0]],
            [[4, 0]],
            [[2, 0], [99, 99]],
            512,
            id="empty cluster",
        ),
        pytest.param([[0, 0]], [[0, 0], [2, 0]], [], [[1, 0]], 1023, id="only A"),
        pytest.param([[0, 0]], [], [[0, 0], [2, 0]], [[1, 0]], 1, id="only B"),
        pytest.param(
            [[0, 0]], [[1, 1]], [[1, 1]], [[0, 0]], 512, id="equal means stay"
        ),
        pytest.param([[5, 5]], [], [], [[5, 5]], 512, id="no points"),
    ],
)
def test_fair_step_on_cases_worked_by_hand(start, a, b, centers, gamma):
    moved, weight = fair_step(compute_moments(start, a, b))
    assert (moved.tolist(), weight * 1024) == (centers, gamma)


def test_other_labels_count_for_lloyd_and_delta_but_not_for_fairness():
    with_other = compute_moments([[0, 0]], a=[[1, 0]], b=[[2, 0]], other=[[6, 0]])
    assert lloyd_centers(with_other).tolist() == [[3, 0]]
    assert fair_step(with_other)[0].tolist() == [[1.5, 0]]
    assert with_other.scores() == pytest.approx(
        {"n_a": 1, "n_b": 1, "cost_a": 1, "cost_b": 4, "phi": 4, "delta": 41 / 3}
    )


@no_deadline
@given(grid_points(20), grid_points(20))
def test_a_fair_center_lies_between_its_group_means(a, b):
    mean_a, mean_b = a.mean(axis=0), b.mean(axis=0)
    gap = np.linalg.norm(mean_a - mean_b)
    [center], _ = fair_step(compute_moments([[0.5, 0.25, 0.125]], a, b))
    detour = np.linalg.norm(center - mean_a) + np.linalg.norm(center - mean_b)
    assert gap < 1e-9 or detour == pytest.approx(gap)


def test_scatter_is_accurate_for_a_tiny_spread_far_from_the_origin():
    points = 1e8 + np.random.default_rng(0).normal(size=(1000, 2)) * 1e-2
    scatter = compute_moments(points[:1], a=points).scatter[0, A]
    assert scatter == pytest.approx(1000 * (points - 1e8).var(axis=0).sum(), rel=1e-9)


@no_deadline
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1),
    st.sampled_from([SMALL_PRIME, LARGE_PRIME]),
    st.integers(1, 20_000),
)
def test_hashes_equal_unbounded_integer_arithmetic(items, prime, width):
    [row] = SketchSpec.draw(1, width, seed=width, prime=prime).hashes(COUNT_SKETCH)
    items = [*items, -(2**63), 2**63 - 1]
    signs = [(-1) ** ((row.sign_a * x + row.sign_b) % prime % width) for x in items]
    cells = [(row.a * x + row.b) % prime % width for x in items]
    assert row.cells(np.array(items)).tolist() == cells
    assert row.signs(np.array(items)).tolist() == signs


@no_deadline
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False)
        | st.integers(-(10**7), 10**7).map(lambda n: (n + 0.5) / 10**4)
    )
)
def test_fixed_point_text_equals_printf(values):
    values = [
        *values,
        0.0,
        -0.0,
        0.03125,
        0.09375,
        0.00015,
        -0.00001,
        0.0001,
        4.5e11,
        1e22,
    ]
    assert format_fixed(np.array(values)).to_pylist() == [
        f"{value:.4f}" for value in values
    ]


def test_gathered_batches_keep_every_row_and_groups_keep_nulls_apart():
    table = pa.table({"a": ["x", None, "x", "x", None], "b": [1, 1, 2, 1, 1]})
    assert [len(batch) for batch in coalesce_batches(table.to_batches(1), 2)] == [
        2,
        2,
        1,
    ]
    numbers, examples = factorize_groups(table.to_batches()[0], ["a", "b"])
    assert numbers.tolist() == [0, 1, 2, 0, 1]
    assert numbers[examples].tolist() == [0, 1, 2]
