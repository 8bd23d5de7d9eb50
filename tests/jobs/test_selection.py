import math
from itertools import product

import numpy as np

from mixwell.plans import sampling, selection
from mixwell.sources.models import load_model
from tests import brute_force
from tests.brute_force import Model
from tests.helpers import assert_rows, assert_saved_model, group_by_key, collect_records


def test_model_log_likelihoods(spark, tables):
    points_by_dim = {3: tables.valid()[1], 32: tables.valid("wide_points", 32)[1]}
    expected = []
    for row in tables["mixture_models"]:
        k, dim = np.shape(row["means"])
        scores = Model.of(row).log_density(points_by_dim[dim])
        expected.append(
            (row["model_name"], k, dim, len(scores), scores.sum(), scores.mean())
        )
    assert_rows(selection.model_log_likelihoods(spark, tables.folder), expected, key=1)


def test_fit_best_of_restarts(spark, tables, tmp_path):
    _, x = tables.valid()
    runs = {
        n: brute_force.run_em(x, tables.model(n), limit=100)
        for n in ("start", "start_b", "start_c")
    }
    max_log_lik = max(run.totals[-1] for run in runs.values())
    best = next(
        n
        for n, run in runs.items()
        if math.isclose(run.totals[-1], max_log_lik, rel_tol=1e-9)
    )
    expected = [
        (name, j, weight, *mean, *run.outcome, name == best)
        for name, run in runs.items()
        for j, (weight, mean, _) in enumerate(zip(*run.final))
    ]
    result = selection.fit_best_of_restarts(spark, tables.folder, str(tmp_path))
    assert_rows(result, expected, key=2)
    assert_saved_model(spark, tmp_path, runs[best].final)


def test_fit_seeded_restarts_runs_each_seed_to_convergence(spark, tables, tmp_path):
    _, x = tables.valid()
    rows_by_seed = group_by_key(
        collect_records(sampling.init_model(spark, tables.folder)), "seed"
    )
    runs = {}
    for seed, rows in rows_by_seed.items():
        means = np.array(
            sorted({(row["component"], row["i"], row["mean_i"]) for row in rows})
        )
        runs[f"seed_{seed}"] = brute_force.run_em(
            x, Model.at(means[:, 2].reshape(3, 3)), reg=1e-6
        )
    result = selection.fit_seeded_restarts(spark, tables.folder, str(tmp_path))
    outcomes = result.select(
        "start_name", "iterations", "log_likelihood", "status"
    ).distinct()
    assert_rows(
        outcomes,
        [(name, *run.outcome, "converged") for name, run in runs.items()],
        key=1,
    )
    (best,) = {row["start_name"] for row in collect_records(result) if row["is_best"]}
    assert math.isclose(
        runs[best].totals[-1], max(run.totals[-1] for run in runs.values())
    )
    assert_saved_model(spark, tmp_path, runs[best].final)


def test_select_k_by_bic(spark, tables, tmp_path):
    _, x = tables.valid()
    rows = []
    for k in range(1, 6):
        run = brute_force.run_em(
            x, Model.at(tables.model("start_pool").means[:k]), 4, 50, reg=1e-6
        )
        n_params = 10 * k - 1
        deviance = -2 * run.totals[-1]
        rows.append(
            (
                k,
                *run.outcome,
                n_params,
                n_params * math.log(len(x)) + deviance,
                2 * n_params + deviance,
            )
        )
    best = min(rows, key=lambda row: row[4])
    result = selection.select_k_by_bic(spark, tables.folder, str(tmp_path))
    assert_rows(result, [(*row, row is best) for row in rows], key=1)
    assert load_model(spark, f"{tmp_path}/model").k == best[0]


def test_cross_validate_covariance_shapes(spark, tables):
    rows, x = tables.valid()
    folds = np.array([row["point_id"] % 3 for row in rows])
    expected = []
    for shape, fold in product(("full", "diagonal", "scalar"), range(3)):
        train, test = x[folds != fold], x[folds == fold]
        run = brute_force.run_em(train, tables.model("start"), 4, 50, shape=shape)
        log_densities = (
            run.final.log_density(train).mean(),
            run.final.log_density(test).mean(),
        )
        expected.append(
            (shape, fold, len(train), len(test), run.outcome[0], *log_densities)
        )
    assert_rows(
        selection.cross_validate_covariance_shapes(spark, tables.folder),
        expected,
        key=2,
    )


def test_fit_kmeans_start(spark, tables):
    _, x = tables.valid()
    centres = tables.model("start_c").means
    for _ in range(5):
        nearest = np.linalg.norm(x[:, None] - centres, axis=2).argmin(axis=1)
        for j in set(nearest):
            centres[j] = x[nearest == j].mean(axis=0)
    run = brute_force.run_em(x, Model.at(centres))
    expected = [(*cell, centres[cell[:2]], *run.outcome) for cell in run.final.cells()]
    assert_rows(selection.fit_kmeans_start(spark, tables.folder), expected, key=3)


def test_split_merge_refit_escapes_local_optimum(spark, tables, tmp_path):
    _, x = tables.valid()
    suboptimal_run, reference_run = (
        brute_force.run_em(x, tables.model(n), limit=100) for n in ("start_b", "start")
    )
    rows = collect_records(
        selection.split_merge_refit(spark, tables.folder, str(tmp_path))
    )

    log_liks = [
        log_lik
        for _, log_lik in sorted({(r["step"], r["log_likelihood"]) for r in rows})
    ]
    assert math.isclose(log_liks[0], suboptimal_run.totals[-1])
    assert (np.diff(log_liks) > 0).all()
    assert log_liks[-1] > reference_run.totals[-1] - 0.01 * len(x)
    assert {row["step"] for row in rows if row["is_final"]} == {len(log_liks) - 1}
    saved_model = Model.of(load_model(spark, f"{tmp_path}/model").as_row())
    assert math.isclose(saved_model.log_density(x).sum(), log_liks[-1])
