import numpy as np
import pytest
from pyspark.sql.functions import raise_error

from mixwell.functions.draws import uniform
from mixwell.operators.bootstrap import resample_counts
from mixwell.plans import retraining
from mixwell.sources.models import load_models
from mixwell.sources.releases import ReleaseStore
from mixwell.sources.tables import read_valid_points
from tests import brute_force
from tests.helpers import assert_rows, collect_records


@pytest.mark.parametrize("test_days", [7, 0])
def test_retrain_and_promote(spark, tables, tmp_path, test_days):
    rows, x = tables.valid()
    days = np.array([row["observed_at"] for row in rows], "datetime64[D]")
    is_test = days > np.nanmax(days) - test_days
    candidate = brute_force.run_em(x[~is_test], tables.model()).final
    models = {"current": tables.model(), "candidate": candidate}
    scores = {
        n: m.log_density(x[is_test]).mean() if test_days else None
        for n, m in models.items()
    }
    live_name = max(scores, key=scores.get) if test_days else "current"
    expected = [
        (
            name,
            j,
            weight,
            *mean,
            (model.clusters(x) == j).sum(),
            (~is_test).sum(),
            is_test.sum(),
        )
        + (scores[name], name == live_name)
        for name, model in models.items()
        for j, (weight, mean, _) in enumerate(zip(*model))
    ]
    mtimes_per_run = []
    for _ in range(2):
        result = retraining.retrain_and_promote(
            spark, tables.folder, str(tmp_path), test_days
        )
        assert_rows(result, expected, key=2)
        mtimes_per_run.append(
            {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
        )
    assert mtimes_per_run[0] == mtimes_per_run[1]
    labels = ReleaseStore(spark, str(tmp_path), retraining.RELEASE_SCHEMA).latest()[1]
    assert_rows(
        labels,
        zip((row["point_id"] for row in rows), models[live_name].clusters(x)),
        key=1,
    )


def test_failed_publish_preserves_previous_release(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path), "id bigint")
    releases.publish(spark.range(1), spark.range(3), "first")
    with pytest.raises(Exception, match="stop"):
        failing_df = spark.range(1).select(
            raise_error("stop").cast("bigint").alias("id")
        )
        releases.publish(failing_df, spark.range(5), "second")
    assert [df.count() for df in releases.latest()] == [1, 3]
    assert releases.is_current("first")


def test_bootstrap_fit_intervals(spark, tables, tmp_path):
    _, x = tables.valid()
    uniform_df = (
        read_valid_points(spark, tables.folder)
        .orderBy("point_id")
        .select(uniform(1, "point_id"))
    )
    uniform_draws = uniform_df.toArrow()[0].to_numpy()
    counts = np.array([resample_counts(uniform_draws, n) for n in range(1, 101)], int)
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.03)
    assert np.abs(np.corrcoef(counts) - np.eye(100)).max() < 5 / len(x) ** 0.5
    fitted = brute_force.run_em(x, tables.model("start"), reg=1e-6).final
    refits = (
        brute_force.run_em(x.repeat(n, axis=0), fitted, reg=1e-6).final for n in counts
    )
    models = [fitted, *refits]
    estimates = np.array([np.column_stack(model[:2]) for model in models])
    expected = [
        (j, name, len(x), estimates[0, j, i], *np.sort(estimates[1:, j, i])[[4, -5]])
        for j in range(3)
        for i, name in enumerate(["weight", "mean_0", "mean_1", "mean_2"])
    ]
    result = retraining.bootstrap_fit_intervals(spark, tables.folder, str(tmp_path))
    assert_rows(result, expected, key=2)
    assert all(row["low"] < row["high"] for row in collect_records(result))
    assert len(load_models(spark, f"{tmp_path}/models")) == 101
