from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, desc, lit, spark_partition_id, when

from mixwell import Mixture
from mixwell.operators import ranking, sampling
from mixwell.operators.coreset import coreset
from mixwell.operators.em import FitError
from mixwell.operators.generation import sample_from_gaussians, sample_from_mixture
from tests.brute_force import Model
from tests.helpers import create_points_df, collect_records, vectors


def test_sample_depends_only_on_seed(spark, monkeypatch):
    def collect_sample(df, seed=1):
        return sampling.sample_exactly(df, 50, "id", seed).orderBy("draw").collect()

    df = spark.range(5000)
    sample = collect_sample(df)
    assert sample == collect_sample(df.orderBy(desc("id")).repartition(7))
    assert sample != collect_sample(df, seed=2)
    assert len(collect_sample(spark.range(20))) == 20
    monkeypatch.setattr(ranking, "MAX_MERGED_ROWS", 0)
    assert sample == collect_sample(df)


def test_initial_means_are_sampled_uniformly(spark):
    points_df = create_points_df(spark, [[float(i)] for i in range(20)])
    inits = sampling.sample_initial_models(points_df, 1, 2, range(300), "id")
    counts = Counter(point_id for init in inits.values() for point_id in init.point_ids)
    assert len(counts) == 20 and max(abs(count - 30) for count in counts.values()) < 20


@pytest.mark.parametrize("row_id", ["id", None])
def test_initial_means_are_distinct_despite_duplicate_vectors(spark, row_id):
    points_df = create_points_df(
        spark, [[0.0, 1.0], [-0.0, 1.0]] * 500 + [[2.0, 1.0], [3.0, 1.0]]
    )
    init = sampling.sample_initial_model(points_df, 2, 3, row_id=row_id)
    assert sorted(init.model.means[:, 0]) == [0, 2, 3]
    repartitioned_init = sampling.sample_initial_model(
        points_df.repartition(5), 2, 3, row_id=row_id
    )
    assert repartitioned_init.point_ids == init.point_ids
    assert np.array_equal(repartitioned_init.model.means, init.model.means)
    with pytest.raises(FitError, match="at least 4 distinct"):
        sampling.sample_initial_model(points_df, 2, 4, row_id=row_id)


def test_large_gaussian_sample_is_distributed_and_deterministic(spark):
    request_df = spark.range(1).selectExpr(
        "id", "array(3D) AS mean", "array(array(2D)) AS colouring", "50001 AS draws"
    )
    rows = collect_records(
        sample_from_gaussians(request_df, "id").withColumn("task", spark_partition_id())
    )
    assert sorted(row["draw"] for row in rows) == list(range(50_001))
    assert len({row["task"] for row in rows}) > 3
    assert (vectors(rows).mean(), vectors(rows).std()) == pytest.approx(
        (3, 2), abs=0.04
    )
    smaller_sample = collect_records(
        sample_from_gaussians(request_df.withColumn("draws", lit(5000)), "id")
    )
    features_by_draw = {row["draw"]: row["features"] for row in rows}
    assert all(
        row["features"] == features_by_draw[row["draw"]] for row in smaller_sample
    )


@pytest.mark.parametrize("dim", [1, 3, 40])
def test_coreset_retains_outlier(spark, dim):
    model = Mixture.around(np.outer([-3, 0, 4], np.ones(dim)))
    outlier = array_repeat(lit(2000.0), dim)
    points_df = sample_from_mixture(spark, model, 20_000).withColumn(
        "features", when(col("draw") == 77, outlier).otherwise(col("features"))
    )
    coreset_rows = collect_records(coreset(points_df, dim, 1000, "draw"))
    weights = {row["draw"]: row["weight"] for row in coreset_rows}
    assert (
        len(coreset_rows) <= 1000
        and sum(weights.values()) == 20_000
        and weights[77] == 1
    )
    reference = Model.of(model.as_row())
    estimate = reference.log_density(vectors(coreset_rows)) @ list(weights.values())
    assert estimate == pytest.approx(
        reference.log_density(vectors(collect_records(points_df))).sum(), rel=0.02
    )
