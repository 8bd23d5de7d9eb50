import numpy as np
import pytest
from pyspark.sql.functions import expr

from mixwell import Mixture
from mixwell.operators import blocks as blocks_module
from mixwell.operators import em
from mixwell.operators.blocks import Blocks
from mixwell.operators.em import Em, Fit, FitError, WeightedEm, fit_mixture
from mixwell.operators.generation import sample_from_mixture
from mixwell.operators.model_search import split_and_merge
from mixwell.sources.fit_states import ResumableFit
from tests import brute_force
from tests.brute_force import Model
from tests.helpers import create_points_df, collect_records, vectors

TRUE_MODEL = Mixture(
    [0.6, 0.4], [[0, 0], [5, 3]], [[[2, 1], [1, 1]], [[1, -0.5], [-0.5, 2]]]
)
INITIAL_MODEL = Mixture.around([[1, -1], [3, 4]])


@pytest.fixture(scope="module")
def blobs(spark) -> np.ndarray:
    return vectors(collect_records(sample_from_mixture(spark, TRUE_MODEL, 600)))


def _assert_matches_reference(fit: Fit, reference: brute_force.FitHistory) -> None:
    assert np.allclose(fit.log_likelihoods, reference.totals, rtol=1e-10)
    for actual, expected in (
        (fit.model, reference.final),
        (fit.previous, reference.models[-2]),
    ):
        assert all(map(np.allclose, Model.of(actual.as_row()), expected))


def test_fit_recovers_mixture_from_single_large_partition(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "MIN_BLOCKS_TO_SPREAD", 1)
    fit = fit_mixture(
        sample_from_mixture(spark, TRUE_MODEL, 100_000).coalesce(1), INITIAL_MODEL
    )
    assert (fit.n_points, fit.status) == (100_000, em.CONVERGED)
    for actual, expected in zip(
        Model.of(fit.model.as_row()), Model.of(TRUE_MODEL.as_row())
    ):
        assert np.allclose(actual, expected, atol=0.05)


def test_fit_matches_reference_when_sums_are_merged_by_shuffle(
    spark, blobs, monkeypatch
):
    monkeypatch.setattr(blocks_module, "MAX_FETCHED_VALUES", 0)
    fit = fit_mixture(
        create_points_df(spark, blobs).repartition(13), INITIAL_MODEL, Em(order=3)
    )
    _assert_matches_reference(
        fit, brute_force.run_em(blobs, Model.of(INITIAL_MODEL.as_row()), order=3)
    )


def test_fit_recovers_from_cache_eviction_and_releases_cache(spark, blobs):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    with Blocks(create_points_df(spark, blobs).repartition(3), 2).cached() as blocks:
        (fit,) = em.run_em_iteration(blocks, [(Fit.starting_from(INITIAL_MODEL), Em())])
        for rdd in get_persistent_rdds().values():
            rdd.unpersist(True)
        (fit,) = em.run_fits_to_completion(blocks, [(fit, Em(order=2))])
    _assert_matches_reference(
        fit, brute_force.run_em(blobs, Model.of(INITIAL_MODEL.as_row()), order=2)
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("parts", [1, 29])
def test_many_passes_uses_one_task_per_core_and_matches_reference(spark, blobs, parts):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    points_df = create_points_df(spark, blobs).repartition(parts)
    with Blocks(points_df, 2).cached(many_passes=True) as blocks:
        sc.setJobGroup(job_group := f"many passes over {parts}", "")
        fit = em.fit_blocks(blocks, INITIAL_MODEL, Em(order=3))
        last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group)))
    assert (
        tracker.getStageInfo(max(last_job.stageIds)).numTasks == sc.defaultParallelism
    )
    _assert_matches_reference(
        fit, brute_force.run_em(blobs, Model.of(INITIAL_MODEL.as_row()), order=3)
    )


def test_fits_share_one_spark_job_per_iteration(spark, blobs):
    sc = spark.sparkContext
    with Blocks(create_points_df(spark, blobs), 2).cached() as blocks:
        sc.setJobGroup("shared passes", "")
        fits = em.fit_each(
            blocks, [(INITIAL_MODEL, Em(max_iter=max_iter)) for max_iter in (1, 3)]
        )
        assert len(sc.statusTracker().getJobIdsForGroup("shared passes")) == 4
    assert [(fit.iterations, fit.status) for fit in fits] == [
        (1, em.AT_LIMIT),
        (3, em.AT_LIMIT),
    ]


def test_order_zero_converges_after_one_iteration(spark, blobs):
    fit = fit_mixture(create_points_df(spark, blobs), INITIAL_MODEL, Em(order=0))
    assert (fit.iterations, fit.status) == (1, em.CONVERGED)


def test_covariance_is_accurate_when_initial_mean_is_far_from_data(spark, blobs):
    fit = fit_mixture(
        create_points_df(spark, blobs + 1e9), Mixture.around([[0, 0]]), Em(max_iter=1)
    )
    assert np.allclose(fit.model.covs[0], np.cov(blobs.T, bias=True), atol=1e-6)


def test_empty_component_has_zero_weight_and_keeps_mean_and_covariance(spark, blobs):
    model = fit_mixture(
        create_points_df(spark, blobs), Mixture.around([[0, 0], [900, 900]])
    ).model
    assert model.weights.tolist() == [1, 0]
    assert (model.means[1].tolist(), model.covs[1].tolist()) == (
        [900, 900],
        [[1, 0], [0, 1]],
    )


def test_sample_weights_are_equivalent_to_repeated_rows(spark, blobs):
    weighted_df = create_points_df(spark, blobs).withColumn(
        "weight", expr("IF(id < 50, 3, 1)")
    )
    repeated = np.vstack([blobs, blobs[:50], blobs[:50]])
    fit = fit_mixture(weighted_df, INITIAL_MODEL, WeightedEm(order=2))
    _assert_matches_reference(
        fit, brute_force.run_em(repeated, Model.of(INITIAL_MODEL.as_row()), order=2)
    )


def test_identical_rows_require_regularisation(spark):
    identical_df = create_points_df(spark, [[0.1, 0.7]] * 7)
    with pytest.raises(FitError, match="collapsed"):
        fit_mixture(identical_df, Mixture.around([[3, 3]]))
    fit = fit_mixture(identical_df, Mixture.around([[3, 3]]), Em(reg=0.5))
    assert fit.model.covs.tolist() == [[[0.5, 0], [0, 0.5]]]


def test_allow_collapse_logs_instead_of_raising(spark, caplog):
    x = np.array([[0.1, 0.7]] * 7)
    initial_model = Mixture.around([[3, 3]])
    fit = fit_mixture(
        create_points_df(spark, x), initial_model, Em(allow_collapse=True)
    )
    _assert_matches_reference(
        fit, brute_force.run_em(x, Model.of(initial_model.as_row()))
    )
    assert fit.model.factors.rank.tolist() == [0] and "collapsed" in caplog.text


@pytest.mark.parametrize(
    ("features", "message"),
    [
        ([], "no points"),
        ([[1e200, 0.0], [0.0, 1.0]], "too large"),
        ([[1.0, 2.0], [1.0]], "not 2 finite numbers"),
        ([[1.0, 2.0], [None, 1.0]], "not 2 finite numbers"),
    ],
)
def test_invalid_input_raises_descriptive_error(spark, features, message):
    with pytest.raises(Exception, match=message):
        fit_mixture(create_points_df(spark, features), INITIAL_MODEL)


def test_resumed_fit_ignores_incomplete_checkpoint(spark, blobs, tmp_path):
    points_df = create_points_df(spark, blobs)
    em_config = Em(order=3)
    assert (
        ResumableFit(spark, str(tmp_path))
        .run(points_df, INITIAL_MODEL, em_config, halt_after=2)
        .running
    )
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()

    resumed = ResumableFit(spark, str(tmp_path))
    fit = resumed.run(points_df, INITIAL_MODEL, em_config)

    _assert_matches_reference(
        fit, brute_force.run_em(blobs, Model.of(INITIAL_MODEL.as_row()), order=3)
    )
    run_by_iteration = dict(resumed.updates().select("iteration", "run").collect())
    assert run_by_iteration == {
        t: 1 if t == 1 else 2 for t in range(1, fit.iterations + 1)
    }
    with pytest.raises(FitError, match="other rules"):
        resumed.run(points_df, INITIAL_MODEL, Em(order=4))
    with pytest.raises(FitError, match="other points"):
        resumed.run(create_points_df(spark, blobs + 1), INITIAL_MODEL, em_config)
    assert not resumed.run(points_df.repartition(3), INITIAL_MODEL, em_config).running


def test_split_and_merge_refits_every_candidate_before_stopping(spark, monkeypatch):
    centres = 9.0 * np.array([[0, 0], [1, 0], [0, 1], [1, 1]])
    x = centres.repeat(60, axis=0) + np.random.default_rng(11).normal(size=(240, 2))
    em_config, rounds = Em(order=3, reg=1e-3), []
    monkeypatch.setattr(
        "mixwell.operators.model_search.fit_each",
        lambda *args: rounds.append(em.fit_each(*args)) or rounds[-1],
    )
    with Blocks(create_points_df(spark, x), 2).cached() as blocks:
        local_optimum = em.fit_blocks(
            blocks, Mixture.around([[-1, 0], [1, 0], [9, 0], [4.5, 9]]), em_config
        )
        *_, (_, final_fit) = split_and_merge(blocks, local_optimum, em_config)
    best_log_likelihood = brute_force.run_em(
        x, Model.at(centres), order=3, reg=1e-3
    ).totals[-1]
    assert final_fit.log_likelihood == pytest.approx(best_log_likelihood, rel=1e-5)
    assert [fit.status for fit in rounds[-1]] == [em.CONVERGED] * 12
    assert all(
        fit.log_likelihood < final_fit.log_likelihood + 1e-3 for fit in rounds[-1]
    )
