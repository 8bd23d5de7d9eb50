import os

import numpy as np
import pytest

from mixwell.operators.em import FitError
from mixwell.plans import fitting
from mixwell.sources.models import load_model
from tests import brute_force
from tests.brute_force import Model, normalise
from tests.helpers import (
    Tables,
    assert_rows,
    assert_saved_model,
    collect_records,
    vectors,
)


def test_em_step(spark, tables):
    _, x = tables.valid()
    old = tables.model()
    new = old.update(x)
    log_likelihoods = old.log_density(x).sum(), new.log_density(x).sum()
    expected = [(*cell, *log_likelihoods) for cell in new.cells()]
    assert_rows(fitting.em_step(spark, tables.folder), expected, key=3)


def test_fit_from_saved_start_writes_loadable_model(spark, tables, tmp_path):
    run = brute_force.run_em(tables.valid()[1], tables.model("start"))
    result = fitting.fit_from_saved_start(spark, tables.folder, str(tmp_path))
    assert_rows(result, [(*cell, *run.outcome) for cell in run.final.cells()], key=3)
    assert np.allclose(load_model(spark, f"{tmp_path}/model").covs, run.final.covs)


def test_fit_from_saved_start_rejects_dimension_mismatch(spark, tables):
    with pytest.raises(FitError, match="32 features"):
        fitting.fit_from_saved_start(spark, tables.folder, start="wide_start")


def test_fit_and_label_points(spark, tables, tmp_path):
    rows, x = tables.valid()
    *_, before, after = brute_force.run_em(x, tables.model("start"), order=2).models
    expected = zip(
        (row["point_id"] for row in rows), before.clusters(x), after.clusters(x)
    )
    assert_rows(
        fitting.fit_and_label_points(spark, tables.folder, str(tmp_path)),
        expected,
        key=1,
    )
    assert_saved_model(spark, tmp_path, after)


def test_fit_convergence_trace(spark, tables, tmp_path):
    _, x = tables.valid()
    models, log_liks = brute_force.run_em(x, tables.model("start_c"))
    expected = [
        (
            t,
            len(x),
            log_lik,
            log_lik - log_liks[t - 1] if t else None,
            t == len(log_liks) - 1,
        )
        for t, log_lik in enumerate(log_liks)
    ]
    result = fitting.fit_convergence_trace(spark, tables.folder, str(tmp_path))
    assert_rows(result, expected, key=1, abs=1e-7)
    assert_saved_model(spark, tmp_path, models[-1])


def test_fit_resume_after_stop_matches_uninterrupted_fit_and_is_idempotent(
    spark, tables, tmp_path
):
    models = brute_force.run_em(tables.valid()[1], tables.model("start")).models[1:]
    expected = [
        (t, *cell, 1 if t <= 2 else 2)
        for t, model in enumerate(models, 1)
        for cell in model.cells()
    ]
    assert_rows(
        fitting.fit_resume_after_stop(spark, tables.folder, str(tmp_path)),
        expected,
        key=4,
    )
    assert_saved_model(spark, tmp_path, models[-1])
    checkpoints = sorted((tmp_path / "state").iterdir())
    assert_rows(
        fitting.fit_resume_after_stop(spark, tables.folder, str(tmp_path)),
        expected,
        key=4,
    )
    assert sorted((tmp_path / "state").iterdir()) == checkpoints


def test_fit_wide_points(spark, tables):
    run = brute_force.run_em(
        tables.valid("wide_points", 32)[1], tables.model("wide_start"), limit=100
    )
    expected = [(*cell, 30, *run.outcome) for cell in run.final.cells()]
    assert_rows(
        fitting.fit_wide_points(spark, tables.folder),
        expected,
        key=3,
        rel=1e-12,
        abs=1e-7,
    )


def test_fit_on_sample(spark, tables, tmp_path):
    rows, x = tables.valid()
    size = min(len(x) // 2, fitting.FIT_SAMPLE_SIZE)
    result = fitting.fit_on_sample(spark, tables.folder, str(tmp_path), size)

    sampled_ids = {
        row["point_id"] for row in collect_records(result) if row["in_sample"]
    }
    ids = [row["point_id"] for row in rows]
    in_sample = np.isin(ids, list(sampled_ids))
    assert in_sample.sum() == size
    model = brute_force.run_em(x[in_sample], tables.model("start")).final
    assert_rows(result, zip(ids, in_sample, model.clusters(x)), key=1)
    assert_saved_model(spark, tmp_path, model)


def test_fit_on_default_sample_size_changes_at_most_three_percent_of_labels(spark):
    large = Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    _, x = large.valid()
    assert len(x) > 10 * fitting.FIT_SAMPLE_SIZE
    labels = (
        fitting.fit_on_sample(spark, large.folder)
        .toArrow()
        .sort_by("point_id")["cluster"]
    )
    full_data_model = brute_force.run_em(x, large.model("start")).final
    assert np.mean(labels.to_numpy() != full_data_model.clusters(x)) <= 0.03


def test_fit_on_coreset_approximates_full_data_fit(spark, tables, tmp_path):
    _, x = tables.valid()
    size = min(5000, len(x) * 3 // 4)
    row = fitting.fit_on_coreset(spark, tables.folder, str(tmp_path), size).first()
    fitted = Model.of(load_model(spark, f"{tmp_path}/model").as_row())
    assert row["log_likelihood"] == pytest.approx(fitted.log_density(x).sum())
    full_data_log_lik = brute_force.run_em(x, tables.model("start")).totals[-1]
    assert row["log_likelihood"] == pytest.approx(full_data_log_lik, rel=0.01)
    assert row["coreset_log_likelihood"] == pytest.approx(full_data_log_lik, rel=0.01)


def test_fit_with_missing_features(spark, tables):
    x = vectors(row for row in tables["points"] if len(row["features"] or ()) == 3)
    complete = x[np.isfinite(x).all(axis=1)]
    partial = x[np.isin(np.isfinite(x).sum(axis=1), (1, 2))]

    def e_step(model: Model) -> tuple[np.ndarray, ...]:
        log_joint, imputed, cond_covs = map(
            np.array, zip(*(brute_force.impute_by_component(model, v) for v in partial))
        )
        return (
            *normalise(np.vstack([log_joint, model.log_joint(complete)])),
            imputed,
            cond_covs,
        )

    def update(model: Model) -> Model:
        _, responsibilities, imputed, cond_covs = e_step(model)
        means, covs = [], []
        for j, resp in enumerate(responsibilities.T):
            mean, cov = brute_force.mean_and_cov(
                np.vstack([imputed[:, j], complete]), resp
            )
            means.append(mean)
            covs.append(
                cov
                + np.tensordot(resp[: len(partial)], cond_covs[:, j], 1) / resp.sum()
            )
        return Model(responsibilities.mean(axis=0), np.array(means), np.array(covs))

    run = brute_force.iterate_until_converged(
        tables.model("start"), update, lambda m: e_step(m)[0].sum(), 6, 100
    )
    expected = [
        (*cell, len(complete) + len(partial), *run.outcome)
        for cell in run.final.cells()
    ]
    assert_rows(
        fitting.fit_with_missing_features(spark, tables.folder), expected, key=3
    )


def test_fit_with_noise_component(spark, tables):
    _, x = tables.valid()

    def log_joint(state: tuple[float, Model]) -> np.ndarray:
        noise_log_joint = np.log(state[0] / np.ptp(x, axis=0).prod())
        return np.column_stack(
            [np.full(len(x), noise_log_joint), state[1].log_joint(x)]
        )

    def update(state: tuple[float, Model]) -> tuple[float, Model]:
        resp = normalise(log_joint(state))[1]
        return resp[:, 0].mean(), state[1].maximise(x, resp[:, 1:])

    start = tables.model("start")
    initial_state = 0.01, start._replace(weights=0.99 * start.weights)
    run = brute_force.iterate_until_converged(
        initial_state, update, lambda s: normalise(log_joint(s))[0].sum(), 6, 100
    )
    noise_weight, model = run.final
    sizes = np.bincount(log_joint(run.final).argmax(axis=1), minlength=4)
    expected = [(-1, noise_weight, *[None] * 4, sizes[0], *run.outcome)] + [
        (j, weight, *mean, cov.trace(), sizes[j + 1], *run.outcome)
        for j, (weight, mean, cov) in enumerate(zip(*model))
    ]
    assert_rows(fitting.fit_with_noise_component(spark, tables.folder), expected, key=1)


def test_fit_semi_supervised(spark, tables, tmp_path):
    rows, x = tables.valid()
    is_labelled = [row["label"] in (0, 1, 2) for row in rows]
    allowed = np.array(
        [
            [not labelled or r["label"] == j for j in range(3)]
            for labelled, r in zip(is_labelled, rows)
        ]
    )

    def e_step(model: Model) -> tuple[np.ndarray, np.ndarray]:
        return normalise(np.where(allowed, model.log_joint(x), -np.inf))

    def update(model: Model) -> Model:
        return model.maximise(x, e_step(model)[1])

    run = brute_force.iterate_until_converged(
        tables.model("start"), update, lambda m: e_step(m)[0].sum(), 6, 100
    )
    resp = e_step(run.final)[1]
    ids = (row["point_id"] for row in rows)
    expected = zip(ids, is_labelled, resp.argmax(axis=1), resp.max(axis=1))
    assert_rows(
        fitting.fit_semi_supervised(spark, tables.folder, str(tmp_path)),
        expected,
        key=1,
    )
    assert_saved_model(spark, tmp_path, run.final)
