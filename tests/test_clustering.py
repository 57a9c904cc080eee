"""Test assignment, training, seeding, summaries and balancing against brute-force results."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from fairstream.operators import balancing, keyed_training
from fairstream.operators import blocks as blocks_module
from fairstream.operators.assignment import assign_nearest, find_farthest_points
from fairstream.operators.balancing import assign_balanced, fit_balanced
from fairstream.operators.blocks import PointBlocks
from fairstream.operators.points import as_ml_vectors
from fairstream.operators.seeding import seed_centers
from fairstream.operators.summary import summarize
from fairstream.operators.training import (
    FAIR,
    CONVERGENCE_TOLERANCE,
    STANDARD,
    TrainingConfig,
    compute_moments,
    train,
    train_all,
)
from fairstream.plans import training, training_sql
from fairstream.plans.inputs import all_points, group_points
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    frame,
    create_points_df,
)


def make_blobs(n: int, dim: int = 2, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate four well-separated Gaussian blobs with very different proportions of group B."""
    rng = np.random.default_rng(seed)
    blob_ids = rng.integers(4, size=n)
    labels = np.where(
        rng.random(n) < np.array([0.05, 0.1, 0.3, 0.8])[blob_ids], "B", "A"
    )
    return rng.normal(size=(n, dim)) + 10 * blob_ids[:, None], labels


@pytest.mark.parametrize("k", [1, 4, 60])
def test_assignment_breaks_ties_by_lowest_center_index(spark, k):
    rng = np.random.default_rng(k)
    points = rng.integers(-3, 4, (500, 3)) / 10
    centers = rng.integers(-3, 4, (k, 3)) / 10
    rows = (
        assign_nearest(create_points_df(spark, points), centers)
        .orderBy("point_id")
        .collect()
    )
    distances = brute_force.squared_distances(points, centers)
    assert [row.cluster_no for row in rows] == distances.argmin(axis=1).tolist()
    assert [row.dist2 for row in rows] == distances.min(axis=1).tolist()


@pytest.mark.parametrize("k", [2, 60])
def test_null_features_get_null_assignments(spark, k):
    features_df = frame(spark, [(None,), ([1.25],), (None,)], "features array<double>")
    for input_df in (features_df, features_df.coalesce(1)):
        assigned_df = assign_nearest(input_df, [[i] for i in range(k)])
        assert_rows_equal(assigned_df, [(None, None, None)] * 2 + [([1.25], 1, 0.0625)])


def test_farthest_points_break_ties_by_lowest_id(spark):
    points_df = create_points_df(spark, [[1], *[[3], [-3]] * 50, [4]]).sort(
        "point_id", ascending=False
    )
    expected = [(0, "A", 1, 101, 16), (0, "A", 2, 1, 9), (0, "A", 3, 2, 9)]
    assert_rows_equal(
        find_farthest_points(points_df, [[0.0], [99.0]], limit=3), expected
    )


@pytest.mark.parametrize(
    "centers", [[], [[]], [[1.0, float("nan")]], [1.0, 2.0], [[1.0] * 3]]
)
def test_rejects_invalid_centers(spark, centers):
    with pytest.raises(ValueError, match="centres must"):
        compute_moments(PointBlocks.pack(create_points_df(spark, [[0, 0]]), 2), centers)


def test_shuffle_aggregation_matches_driver_aggregation(spark, monkeypatch):
    points, labels = make_blobs(2000)
    with PointBlocks.pack(
        create_points_df(spark, points, labels), 2
    ).cached() as blocks:
        driver_moments = compute_moments(blocks, points[:5])
        monkeypatch.setattr(blocks_module, "MAX_FETCHED_VALUES", 0)
        assert compute_moments(blocks, points[:5]).totals == pytest.approx(
            driver_moments.totals
        )
    assert driver_moments.phi == pytest.approx(
        brute_force.phi(points, labels, points[:5])
    )
    assert not blocks.frame.is_cached


def test_lost_cached_blocks_are_recomputed_from_source(spark):
    points, labels = make_blobs(2000)
    with PointBlocks.pack(
        create_points_df(spark, points, labels).repartition(3), 2
    ).cached() as blocks:
        expected = compute_moments(blocks, points[:5])
        # Unpersist the RDD directly, bypassing Spark SQL, to simulate losing every executor.
        sc = spark._jsc.sc()
        [rdd_info] = sc.getRDDStorageInfo()
        assert rdd_info.numCachedPartitions() == 3
        sc.unpersistRDD(rdd_info.id(), True)
        assert not sc.getRDDStorageInfo()
        assert compute_moments(blocks, points[:5]).totals == pytest.approx(
            expected.totals
        )


def test_batched_training_matches_individual_training(spark):
    points, labels = make_blobs(1000)
    configs = {
        "settles": TrainingConfig(
            STANDARD,
            np.array([[0, 0], [9, 9], [21, 21], [33, 33]]),
            50,
            CONVERGENCE_TOLERANCE,
        ),
        "fair": TrainingConfig(FAIR, points[:3], 4),
        "untouched": TrainingConfig(FAIR, points[:2], 0),
    }
    with PointBlocks.pack(
        create_points_df(spark, points, labels), 2
    ).cached() as blocks:
        models = train_all(blocks, configs)
        assert models["fair"].centers == pytest.approx(
            train(blocks, configs["fair"]).centers
        )
    assert [model.steps_run for model in models.values()] == [2, 4, 0]
    expected = brute_force.run_lloyd(points, configs["settles"].start, 50)
    assert models["settles"].centers == pytest.approx(expected)


@pytest.mark.parametrize("id_column", [None, "point_id"])
def test_initial_centers_depend_on_seed_but_not_partitioning(spark, id_column):
    points_df = create_points_df(spark, *make_blobs(3000))
    centers, repartitioned_centers, reseeded_centers = (
        seed_centers(
            PointBlocks.pack(points_df.repartition(n), 2, id_column=id_column), 4, seed
        )
        for n, seed in [(1, 3), (7, 3), (7, 4)]
    )
    assert (centers == repartitioned_centers).all()
    assert (centers != reseeded_centers).any()
    assert sorted(np.rint(centers[:, 0] / 10)) == [0, 1, 2, 3]


def test_seeding_finds_small_outlier_cluster(spark):
    points = np.vstack([make_blobs(5000)[0], [[1e4, 1e4], [1e4 + 1, 1e4]]])
    centers = seed_centers(
        PointBlocks.pack(create_points_df(spark, points), 2), 5, seed=0
    )
    assert brute_force.squared_distances(points, centers).min(axis=1).mean() < 3


def test_seeding_places_center_on_heavily_duplicated_point(spark):
    points = np.vstack([make_blobs(6000, dim=8)[0], np.full((3000, 8), 2.0)])
    blocks = PointBlocks.pack(create_points_df(spark, points), 8, id_column="point_id")
    assert (
        brute_force.squared_distances(
            points[-1:], seed_centers(blocks, 5, seed=0)
        ).min()
        < 0.1
    )


@pytest.mark.parametrize("id_column", [None, "point_id"])
@pytest.mark.parametrize("k", [1, 3, 4, 9])
def test_initial_centers_are_unique_and_capped_at_distinct_point_count(
    spark, k, id_column
):
    points = [[0.0, 0.0], [-0.0, 0.0], [1, 0], [0, 1]] + [[1, 1]] * 500
    blocks = PointBlocks.pack(create_points_df(spark, points), 2, id_column=id_column)
    centers = seed_centers(blocks, k, seed=1)
    assert len(centers) == len(np.unique(centers, axis=0)) == min(k, 4)
    assert ((centers >= 0) & (centers <= 1)).all()


def test_seeding_cost_is_close_to_trained_cost(spark):
    tables_dir = data_dir("sf0.001")
    points, _ = brute_force.collect_points(all_points(spark, tables_dir))
    rows = training.kmeans_seed(spark, tables_dir).collect()
    delta = (
        brute_force.squared_distances(points, [row.center for row in rows])
        .min(axis=1)
        .mean()
    )
    assert [(row.cluster_no, row.n) for row in rows] == [
        (i, len(points)) for i in range(8)
    ]
    assert rows[0].delta == pytest.approx(delta)
    assert delta < 1.3 * training.kmeans_standard(spark, tables_dir).first().delta


def test_mllib_trains_on_projected_vectors(spark):
    vectors_df = as_ml_vectors(create_points_df(spark, *make_blobs(200)))
    assert vectors_df.columns == ["point_id", "features"]
    assert len(KMeans(k=4, maxIter=2, seed=0).fit(vectors_df).clusterCenters()) == 4


def test_distributed_training_of_large_sites_matches_sql(
    spark, odd_dir, monkeypatch, either_join
):
    monkeypatch.setattr(keyed_training, "VALUES_PER_BUCKET", 200)
    if either_join == "shuffle":
        monkeypatch.setattr(keyed_training, "MAX_SCATTERED_KEYS", 0)
        monkeypatch.setattr(keyed_training, "BLOCKS_PER_TASK", 1)
    result_df = training.fair_kmeans_per_site(spark, odd_dir)
    assert_matches_sql(result_df, training_sql.FAIR_KMEANS_PER_SITE, odd_dir)


def test_hot_keys_support_many_centers_or_no_valid_points(spark, monkeypatch):
    monkeypatch.setattr(keyed_training, "VALUES_PER_BUCKET", 100)
    points, labels = make_blobs(200, dim=12)
    points_df = create_points_df(spark, points, labels)
    invalid_df = points_df.selectExpr(
        "point_id", "features", "'C' AS grp", "'junk' AS shop"
    )
    input_df = points_df.selectExpr("*", "'main' AS shop").union(invalid_df)
    [model] = keyed_training.train_fair_by_key(
        input_df, "shop", points[:5], 2
    ).collect()
    expected = train(
        PointBlocks.pack(points_df, 12), TrainingConfig(FAIR, points[:5], 2)
    ).centers
    assert np.array(model.centers) == pytest.approx(expected)
    assert model.phi == pytest.approx(brute_force.phi(points, labels, expected))


def test_summary_preserves_group_weight_mean_and_variance(spark):
    points, labels = make_blobs(3000)
    with PointBlocks.pack(
        create_points_df(spark, points, labels), 2
    ).cached() as blocks:
        summary = summarize(blocks, 60, seed=0)
        center = np.array([[3.0, 4.0]])
        assert summary.moments(center).totals == pytest.approx(
            compute_moments(blocks, center).totals
        )
    summary_df = summary.to_frame(spark)
    assert summary_df.count() <= 60
    assert dict(summary_df.groupBy("grp").sum("weight").collect()) == {
        g: sum(labels == g) for g in "AB"
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_training_on_summary_is_nearly_as_fair_as_on_full_dataset(spark, scale):
    tables_dir = data_dir(scale)
    points, labels = brute_force.collect_points(group_points(spark, tables_dir))
    rows = training.fair_kmeans_on_summary(spark, tables_dir).collect()
    phi = brute_force.phi(points, labels, [row.center for row in rows])
    assert (len(rows), rows[0].n_a + rows[0].n_b) == (8, len(points))
    assert rows[0].summary_size <= 2000
    assert rows[0].phi == pytest.approx(phi)
    assert phi <= 1.1 * training.kmeans_fair(spark, tables_dir).first().phi


def separated_groups():
    points, _ = make_blobs(8000)
    return points, np.where(points[:, 0] > 25, "B", "A")


def a_third_are_copies():
    points, labels = make_blobs(12000)
    points[:4000], labels[:4000] = 4.0, "A"
    return points, labels


@pytest.mark.parametrize(
    "make", [lambda: make_blobs(8000), separated_groups, a_third_are_copies]
)
def test_balanced_clusters_match_overall_group_proportions(spark, make):
    points, labels = make()
    points_df = create_points_df(spark, points, labels)
    with PointBlocks.pack(points_df, 2).cached() as blocks:
        model = fit_balanced(blocks, 4, seed=0)
    rows = assign_balanced(points_df, model, seed=0).orderBy("point_id").collect()
    clusters = np.array([row.cluster_no for row in rows])
    costs = [row.dist2 for row in rows]
    n_a, n_b = (np.bincount(clusters[labels == label], minlength=4) for label in "AB")
    assert n_a / n_a.sum() == pytest.approx(n_b / n_b.sum(), abs=0.03)
    assert costs == pytest.approx(((points - model.centers[clusters]) ** 2).sum(axis=1))
    assert np.mean(costs) < 0.75 * points.var(axis=0).sum()


def test_balancing_adds_little_cost_on_sample_data(spark):
    tables_dir = data_dir("sf0.01")
    result_pdf = training.balanced_clustering(spark, tables_dir).toPandas()
    is_b = result_pdf.grp == "B"
    assert (
        len(result_pdf)
        == result_pdf.point_id.nunique()
        == group_points(spark, tables_dir).count()
    )
    b_proportions = list(is_b.groupby(result_pdf.cluster_no).mean())
    assert b_proportions == pytest.approx([is_b.mean()] * 8, abs=0.015)
    assert (
        result_pdf.dist2.mean()
        < 1.25 * training.kmeans_standard(spark, tables_dir).first().delta
    )


def test_price_of_balance_compares_methods_on_same_points(spark):
    result_pdf = training.price_of_balance(spark, data_dir("sf0.01")).toPandas()
    by_method = result_pdf.assign(
        total=result_pdf.cost * (result_pdf.n_a + result_pdf.n_b)
    ).groupby("method")
    assert by_method.n_a.sum().nunique() == by_method.n_b.sum().nunique() == 1
    assert (
        by_method.share_b.std()["balanced"] < by_method.share_b.std()["standard"] / 10
    )
    assert (
        1 < by_method.total.sum()["balanced"] / by_method.total.sum()["standard"] < 1.25
    )


@pytest.mark.parametrize(
    ("points", "labels"), [([[0, 0], [9, 9], [9, 9]], "AAA"), ([[1, 1]] * 3, "AAB")]
)
def test_balancing_handles_single_group_or_identical_points(spark, points, labels):
    points_df = create_points_df(spark, points, labels)
    model = fit_balanced(PointBlocks.pack(points_df, 2), 4, seed=0)
    costs = [row.dist2 for row in assign_balanced(points_df, model, seed=0).collect()]
    assert costs == pytest.approx([0] * 3)


def test_balancing_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(balancing, "MAX_PRICE_STEPS", 0)
    with pytest.raises(RuntimeError, match="no balance found"):
        fit_balanced(
            PointBlocks.pack(create_points_df(spark, *separated_groups()), 2), 4, seed=0
        )
