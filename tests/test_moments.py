import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from mixwell import Mixture
from mixwell.operators import gaussians, quality
from mixwell.operators.moments import (
    compute_component_sums,
    merge_sums,
    compute_weighted_sums,
    with_estimates,
)
from tests import brute_force
from tests.brute_force import mean_and_cov
from tests.helpers import assert_rows, create_points_df, collect_records


@pytest.mark.parametrize("dim", [2, 15])
def test_partial_sums_merge_into_accurate_weighted_estimates(spark, dim):
    x = np.random.default_rng(dim).normal(size=(90, dim)) + 1e8
    points_df = create_points_df(spark, x).selectExpr(
        "*", "nullif(id DIV 30, 0) AS part", "array(id / 90, 1D, 0D) AS shares"
    )
    partial_sums_df = compute_weighted_sums(
        points_df, "shares", np.full((3, dim), 1e8), ["part"]
    )
    assert partial_sums_df.count() == 9
    *non_empty, empty = collect_records(
        with_estimates(merge_sums(partial_sums_df)).orderBy("component")
    )
    for row, weights in zip(non_empty, (np.arange(90) / 90, np.ones(90))):
        mean, cov = mean_and_cov(x, weights)
        assert (row["n_points"], row["weight"]) == pytest.approx((90, weights.mean()))
        assert np.allclose(row["mean"], mean, rtol=1e-15) and np.allclose(
            row["cov"], cov
        )
    assert (empty["weight"], empty["mean"]) == (0, [None] * dim)


def test_merge_sums_rejects_sums_from_different_models(spark):
    points_df = create_points_df(spark, [[1.0]])
    first_df, second_df = (
        compute_component_sums(points_df, Mixture.gaussian(mean)) for mean in (0, 1)
    )
    with pytest.raises(Exception, match="different models"):
        merge_sums(first_df.union(second_df)).collect()


@pytest.mark.parametrize("dim", [3, 40])
@pytest.mark.usefixtures("without_broadcasts")
def test_group_ranks_and_distances_are_accurate_far_from_origin(spark, dim):
    rng = np.random.default_rng(dim)
    groups = [
        np.full((6, dim), 0.1),
        1e3 + 1e-6 * rng.normal(size=(3, dim)),
        rng.normal(size=(60, dim)),
    ]
    group_col = when(col("id") < 6, 0).when(col("id") < 9, 1).otherwise(2)
    points_df = (
        create_points_df(spark, np.vstack(groups))
        .withColumn("group", group_col)
        .repartition(4)
    )
    gaussians_df = gaussians.fit_gaussians_by_key(points_df, dim, "group", "id")
    gaussians_df = gaussians.with_factors(gaussians_df, "rank", "whitening", "log_pdet")
    scored_df = gaussians.score_by_key(points_df, gaussians_df, dim, "group", "id")
    distances = np.concatenate(
        [brute_force.distance_sq(x, *mean_and_cov(x)) for x in groups]
    )
    expected = zip(range(69), np.repeat([0, 2, dim], [6, 3, 60]), distances)
    assert_rows(
        scored_df.select("id", "rank", "distance_sq"), expected, key=1, rel=1e-5
    )


def test_silhouettes_match_pairwise_reference(spark):
    x = np.vstack([np.random.default_rng(4).normal(size=(40, 2)) * 2, [[50, 50]]])
    model = Mixture.around([[-1, 0], [1, 0], [50, 49], [-90, 0]])
    labels = brute_force.Model.of(model.as_row()).clusters(x)
    distances_sq = ((x[:, None] - x) ** 2).sum(axis=2)
    expected = [(40, 0.0)]
    for i, label in enumerate(labels[:40]):
        intra_dist = distances_sq[i, labels == label].sum() / (
            (labels == label).sum() - 1
        )
        inter_dist = min(
            distances_sq[i, labels == other].mean() for other in set(labels) - {label}
        )
        expected.append((i, (inter_dist - intra_dist) / max(intra_dist, inter_dist)))
    points_df = create_points_df(spark, x)
    assert_rows(
        quality.with_silhouette(points_df, model).select("id", "silhouette"),
        expected,
        key=1,
    )
    single_cluster_df = quality.with_silhouette(
        points_df, Mixture.around([[0, 0], [-90, 0]])
    )
    assert {row["silhouette"] for row in collect_records(single_cluster_df)} == {0}


def test_principal_axes_are_limited_to_covariance_rank(spark):
    points_df = create_points_df(spark, [[0.3, 0.1]] * 3 + [[9.0, 10.0], [12.0, 6.0]])
    (axis,) = collect_records(
        quality.compute_principal_axes(points_df, Mixture.around([[0, 0], [9, 9]]), 3)
    )
    assert (axis["cluster"], axis["variance"], axis["explained"]) == pytest.approx(
        (1, 6.25, 1)
    )
    assert axis["loadings"] == pytest.approx([-0.6, 0.8])


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        ("int(NULL)", (0, None, None, None)),
        ("IF(id < 2, 5, NULL)", (2, 1.0, None, None)),
        ("IF(id < 2, 9, -4)", (4, 1.0, 1.0, 1.0)),
    ],
)
def test_label_agreement_is_null_when_undefined(spark, label, expected):
    points_df = create_points_df(spark, [[0.0], [1.0], [9.0], [10.0]]).withColumn(
        "label", expr(label)
    )
    result_df = quality.compute_label_agreement(
        points_df, {"model": Mixture.around([[0], [9]])}, "label"
    )
    assert_rows(result_df, [("model", *expected)], key=1)
