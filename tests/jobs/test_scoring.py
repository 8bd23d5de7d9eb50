import numpy as np
import pytest

from mixwell.plans import scoring
from tests import brute_force
from tests.brute_force import Model, logpdf
from tests.helpers import (
    assert_rows,
    assert_saved_model,
    group_by_key,
    get_physical_plan,
    vectors,
)


def _pad_invalid_rows(
    tables, *columns: np.ndarray, table: str = "points", dim: int = 3
) -> list[tuple]:
    """Return (id, *values) for each row, using `columns` for valid rows and nulls otherwise."""
    key = next(iter(tables[table][0]))
    values = dict(zip((row[key] for row in tables.valid(table, dim)[0]), zip(*columns)))
    return [
        (row[key], *values.get(row[key], [None] * len(columns)))
        for row in tables[table]
    ]


def _get_single_component(tables, name: str) -> tuple[np.ndarray, np.ndarray]:
    _, (mean,), (cov,) = tables.model(name)
    return mean, cov


def test_mahalanobis_distance(spark, tables):
    distances = brute_force.distance_sq(
        tables.valid()[1], *_get_single_component(tables, "single")
    )
    result = scoring.mahalanobis_distance(spark, tables.folder)
    assert_rows(result, _pad_invalid_rows(tables, distances), key=1)


def test_gaussian_logpdf(spark, tables):
    scores = (
        logpdf(tables.valid()[1], *_get_single_component(tables, n))
        for n in ("single", "flat")
    )
    assert_rows(
        scoring.gaussian_logpdf(spark, tables.folder),
        _pad_invalid_rows(tables, *scores),
        key=1,
    )


def test_gaussian_pdf(spark, tables):
    _, x = tables.valid()
    mean, cov = _get_single_component(tables, "single")
    scores = [logpdf(x, mean, c) for c in (cov, np.diag([18, 16, 10]), 16 * np.eye(3))]
    scores += [
        logpdf(x[:, :1], [m], [[variance]]) for m, variance in ((2.5, 0.5), (0, 1))
    ]
    expected = _pad_invalid_rows(tables, *np.exp(scores))
    assert_rows(scoring.gaussian_pdf(spark, tables.folder), expected, key=1, abs=1e-300)


def test_mixture_logpdf(spark, tables):
    expected = _pad_invalid_rows(tables, tables.model().log_density(tables.valid()[1]))
    assert_rows(scoring.mixture_logpdf(spark, tables.folder), expected, key=1)


def test_responsibilities(spark, tables):
    rows, x = tables.valid()
    expected = [
        (row["point_id"], j, resp)
        for row, responsibilities in zip(rows, tables.model().responsibilities(x))
        for j, resp in enumerate(responsibilities)
    ]
    assert_rows(
        scoring.responsibilities(spark, tables.folder), expected, key=2, abs=1e-300
    )


def test_assign_cluster_writes_all_columns_partitioned_by_cluster(
    spark, tables, tmp_path
):
    resp = tables.model().responsibilities(tables.valid()[1])
    labels = _pad_invalid_rows(tables, resp.argmax(axis=1), resp.max(axis=1))
    expected = [
        (i, row["source_id"], *rest)
        for row, (i, *rest) in zip(tables["points"], labels)
    ]
    assert_rows(
        scoring.assign_cluster(spark, tables.folder, str(tmp_path)), expected, key=1
    )
    partition_df = spark.read.parquet(f"{tmp_path}/assignments/cluster=1")
    assert partition_df.columns == [*tables["points"][0], "confidence"]


def test_score_wide_points(spark, tables):
    model, (_, x) = tables.model("wide"), tables.valid("wide_points", 32)
    scores = model.clusters(x), model.cluster_distances(x), model.log_density(x)
    expected = _pad_invalid_rows(tables, *scores, table="wide_points", dim=32)
    assert_rows(scoring.score_wide_points(spark, tables.folder), expected, key=1)


def test_impute_missing_features(spark, tables):
    expected = []
    for row in tables["points"]:
        vector = np.array(row["features"] or [], dtype=float)
        if len(vector) == 3 and (n_missing := (~np.isfinite(vector)).sum()) in (1, 2):
            log_joint, imputed, _ = brute_force.impute_by_component(
                tables.model(), vector
            )
            resp = brute_force.normalise(log_joint[None])[1][0]
            expected.append(
                (row["point_id"], n_missing, log_joint.argmax(), *(resp @ imputed))
            )
    assert_rows(scoring.impute_missing_features(spark, tables.folder), expected, key=1)


def test_whiten_points(spark, tables, tmp_path):
    rows, x = tables.valid()
    mean, cov = brute_force.mean_and_cov(x)
    eigvals, eigvecs = brute_force.truncated_eigh(cov)
    matrix = eigvecs @ np.diag(eigvals**-0.5) @ eigvecs.T
    expected = [(row["point_id"], *z) for row, z in zip(rows, (x - mean) @ matrix)]
    assert_rows(
        scoring.whiten_points(spark, tables.folder, str(tmp_path)), expected, key=1
    )
    assert np.allclose(
        spark.read.parquet(f"{tmp_path}/whitening").first()["matrix"], matrix
    )


def test_gaussian_classifier(spark, tables, tmp_path):
    rows, x = tables.valid()
    classes = dict(sorted(group_by_key(rows, "label").items()))
    means, covs = zip(
        *(brute_force.mean_and_cov(vectors(members)) for members in classes.values())
    )
    sizes = np.array([len(members) for members in classes.values()])
    model = Model(
        sizes / sizes.sum(), np.array(means), np.array(covs) + 1e-6 * np.eye(3)
    )
    expected = [
        (
            row["point_id"],
            row["label"],
            list(classes)[posteriors.argmax()],
            posteriors.max(),
        )
        for row, posteriors in zip(rows, model.responsibilities(x))
    ]
    assert_rows(
        scoring.gaussian_classifier(spark, tables.folder, str(tmp_path)),
        expected,
        key=1,
    )
    assert_saved_model(spark, tmp_path, model)


@pytest.mark.parametrize(
    "job", [scoring.gaussian_pdf, scoring.mixture_logpdf, scoring.responsibilities]
)
def test_low_dimensional_scoring_uses_single_codegen_stage_and_column_pruning(
    spark, tables, job
):
    plan = get_physical_plan(job(spark, tables.folder))
    assert "Exchange" not in plan and "Python" not in plan and "*(2)" not in plan
    assert "ReadSchema: struct<point_id:bigint,features:array<double>>" in plan
