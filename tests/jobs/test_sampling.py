import numpy as np

from mixwell.plans import sampling
from tests import brute_force
from tests.brute_force import Model
from tests.helpers import assert_rows, group_by_key, collect_records


def _extract_coordinates(rows: list[dict]) -> np.ndarray:
    return np.array([[row["x0"], row["x1"], row["x2"]] for row in rows])


def _assert_sampled_from(
    x: np.ndarray, mean: np.ndarray, cov: np.ndarray, errors: float
) -> None:
    variances = cov.diagonal()
    cov_std_error = np.sqrt((np.outer(variances, variances) + cov**2) / len(x))
    assert (
        np.abs(x.mean(axis=0) - mean) <= errors * np.sqrt(variances / len(x)) + 1e-9
    ).all()
    assert (np.abs(np.cov(x.T) - cov) <= errors * cov_std_error + 1e-9).all()


def test_sample_rows(spark, tables):
    features_by_id = {row["point_id"]: row["features"] for row in tables.valid()[0]}
    samples = collect_records(sampling.sample_rows(spark, tables.folder))
    ids = [row["point_id"] for row in samples]
    assert (
        sorted(row["draw"] for row in samples) == list(range(500))
        and len(set(ids)) == 500
    )
    assert _extract_coordinates(samples).tolist() == [
        features_by_id[point_id] for point_id in ids
    ]
    assert (
        abs(np.mean(np.array(ids) < np.median(list(features_by_id))) - 0.5)
        < 5 * 0.5 / 500**0.5
    )


def test_sample_per_cluster(spark, tables):
    rows, x = tables.valid()
    ids = np.array([row["point_id"] for row in rows])
    labels = tables.model().clusters(x)
    actual = group_by_key(
        collect_records(sampling.sample_per_cluster(spark, tables.folder)), "cluster"
    )
    assert actual.keys() == set(labels)
    for cluster, samples in actual.items():
        members = set(ids[labels == cluster])
        assert sorted(row["draw"] for row in samples) == list(range(100))
        assert len({row["point_id"] for row in samples} & members) == 100
        assert {row["cluster_size"] for row in samples} == {len(members)}


def test_init_model(spark, tables):
    features_by_id = {row["point_id"]: row["features"] for row in tables.valid()[0]}
    result = sampling.init_model(spark, tables.folder)
    sampled_ids = {
        (row["seed"], row["component"]): row["point_id"]
        for row in collect_records(result)
    }
    expected = []
    for seed in range(1, 6):
        start = Model.at([features_by_id[sampled_ids[seed, j]] for j in range(3)])
        assert len(np.unique(start.means, axis=0)) == 3
        expected += [
            (seed, *cell, sampled_ids[seed, cell[0]]) for cell in start.cells()
        ]
    assert_rows(result, expected, key=4, rel=0, abs=0)
    assert len(set(sampled_ids.values())) > 12


def test_weighted_coreset_approximates_log_likelihood_for_each_model(spark, tables):
    rows, x = tables.valid()
    size = min(5000, len(x) * 3 // 4)
    coreset = collect_records(
        sampling.weighted_coreset(spark, tables.folder, size=size)
    )
    weights = np.array([row["weight"] for row in coreset])
    features_by_id = {row["point_id"]: row["features"] for row in rows}
    assert len({row["point_id"] for row in coreset}) == len(coreset) <= size
    assert _extract_coordinates(coreset).tolist() == [
        features_by_id[row["point_id"]] for row in coreset
    ]
    assert weights.min() > 0 and weights.sum() == len(x)
    for model in map(Model.of, tables["mixture_models"]):
        if model.means.shape[1] == 3:
            estimate = weights @ model.log_density(_extract_coordinates(coreset))
            assert abs(estimate / model.log_density(x).sum() - 1) < 0.03


def test_sample_gaussian(spark, tables):
    actual = group_by_key(
        collect_records(sampling.sample_gaussian(spark, tables.folder)), "source_id"
    )
    for spec in tables["gaussian_specs"]:
        status, dim, mean, cov = brute_force.expand_spec(spec)
        n_draws = (
            max(1 if spec["draws"] is None else spec["draws"], 0)
            if status == "ok"
            else 0
        )
        values = sorted(
            (r["draw"], r["i"], r["value"]) for r in actual.pop(spec["source_id"], [])
        )
        assert [value[:2] for value in values] == list(np.ndindex(n_draws, dim))
        if n_draws:
            x = np.array(values)[:, 2].reshape(n_draws, dim)
            basis = brute_force.truncated_eigh(cov)[1]
            assert np.allclose((x - mean) @ basis @ basis.T, x - mean)
        if n_draws >= 200:
            _assert_sampled_from(x, mean, cov, errors=5)
    assert not actual


def test_sample_mixture(spark, tables):
    samples = collect_records(sampling.sample_mixture(spark, tables.folder))
    n = len(tables["points"])
    assert sorted(row["draw"] for row in samples) == list(range(n))
    assert len(np.unique(_extract_coordinates(samples), axis=0)) == n
    components = group_by_key(samples, "component")
    for j, (weight, mean, cov) in enumerate(zip(*tables.model())):
        assert (
            abs(len(components[j]) / n - weight)
            < 4 * (weight * (1 - weight) / n) ** 0.5
        )
        _assert_sampled_from(_extract_coordinates(components[j]), mean, cov, errors=4)
