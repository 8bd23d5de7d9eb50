"""Initialisation, scoring, comparison and adaptation for tables with one mixture per key."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    stddev_pop,
    struct,
    var_pop,
    when,
    zip_with,
)

from mixwell.functions import arrow, kernels
from mixwell.functions.aggregates import collect_in_order
from mixwell.functions.factors import (
    constant_terms,
    get_cutoff_column,
    mixture_terms,
    iter_model_stacks,
)
from mixwell.functions.vectors import is_valid_vector, literal, vector_sql
from mixwell.model import PARAMETERS, Mixture
from mixwell.operators.joins import LookupTable
from mixwell.operators.scoring import score_with_terms


def init_spaced_models(
    points: DataFrame,
    dim: int,
    key: str,
    steps: Sequence[float],
    features: str = "features",
    variance: float | None = None,
) -> DataFrame:
    """Initialise one equally weighted mixture per key from valid points.

    Component means are offset from the group mean by ``steps`` standard deviations in every
    feature. Covariances are diagonal and use the group's variances unless ``variance`` is given.
    """
    values = [expr(vector_sql(points, features))[i] for i in range(dim)]
    variances = [
        var_pop(value) if variance is None else lit(variance) for value in values
    ]
    zeros = [lit(0.0)] * dim
    cov_rows = (
        array(*zeros[:i], var, *zeros[i + 1 :]) for i, var in enumerate(variances)
    )
    means = (array(*(avg(v) + step * stddev_pop(v) for v in values)) for step in steps)
    return points.groupBy(key).agg(
        array_repeat(lit(1 / len(steps)), len(steps)).alias("weights"),
        array(*means).alias("means"),
        array_repeat(array(*cov_rows), len(steps)).alias("covs"),
    )


def score_by_model(
    points: DataFrame,
    models: DataFrame,
    *scores: str,
    dim: int,
    key: str,
    row_id: str,
    features: str = "features",
) -> DataFrame:
    """Add the requested scores, using each key's model and its eigenvalue cutoff.

    ``features`` names an array or scalar numeric column. Scores are null if it does not contain
    exactly ``dim`` finite values, or if the key has no model.
    """
    lookup = LookupTable(
        models.select(key, mixture_terms(get_cutoff_column(models)).alias("_terms")),
        [key],
    )
    terms_if_valid = when(
        is_valid_vector(vector_sql(points, features), dim), col("_terms")
    )
    joined_df = lookup.attach_to(points, row_id, "left").withColumn(
        "_terms", terms_if_valid
    )
    return score_with_terms(
        joined_df, *scores, dim=dim, features=features, terms="_terms"
    )


def estimate_kl_divergence(
    baseline: Mixture,
    n_nodes: int = 128,
    cutoff: Column | float = kernels.EIGENVALUE_CUTOFF,
) -> Column:
    """Estimate the Kullback-Leibler divergence of each row's mixture from ``baseline``.

    Every component is integrated over the same fixed nodes. They are symmetric and have exactly
    unit covariance, so the result is exact between two single Gaussians.
    """
    dim = baseline.dim
    samples = np.random.default_rng(0).standard_normal(
        (dim, max(n_nodes // 2, 2 * dim))
    )
    samples = np.linalg.solve(
        np.linalg.cholesky(samples @ samples.T / samples.shape[1]), samples
    )
    standard_nodes = np.hstack([samples, -samples])

    def estimate(models: Mixture) -> np.ndarray:
        x = models.means[..., None] + models.factors.colouring @ standard_nodes
        x = x.swapaxes(1, 2).reshape(len(x), dim, -1)
        log_p, log_q = (
            kernels.posterior(m.log_joint(x))[0] for m in (models, baseline)
        )
        per_component = (log_p - log_q).reshape(*models.weights.shape, -1).mean(axis=2)
        return np.maximum((models.weights * per_component).sum(axis=1), 0.0)

    @arrow_udf("double")
    def divergence(*columns: pa.Array) -> pa.Array:
        result = np.empty(len(columns[0]))
        for row_indices, models in iter_model_stacks(*columns):
            for chunk in arrow.chunks(len(row_indices), models.k * standard_nodes.size):
                result[row_indices[chunk]] = estimate(models.take(chunk))
        return pa.array(result)

    return divergence(*PARAMETERS, lit(cutoff))


def adapt_means(
    models: DataFrame,
    points: DataFrame,
    fallback: Mixture,
    *,
    key: str,
    row_id: str,
    relevance: float,
) -> DataFrame:
    """Return ``n_points`` and a model with MAP-adapted means per non-null key with valid points.

    Each prior mean counts as ``relevance`` points when averaged with the responsibility-weighted
    new points (Reynolds, Quatieri and Dunn, 2000). Keys missing from ``models`` use ``fallback``
    as their prior and have ``had_model`` set to false.
    """
    dim = fallback.dim
    lookup = LookupTable(
        models.select(key, mixture_terms(get_cutoff_column(models)).alias("terms")),
        [key],
    )
    joined_df = lookup.attach_to(points.filter(col(key).isNotNull()), row_id, "left")
    joined_df = joined_df.withColumn(
        "terms", coalesce("terms", constant_terms(fallback))
    )
    responsibilities_df = score_with_terms(
        joined_df, "responsibilities", dim=dim
    ).select(
        key, "features", posexplode("responsibilities").alias("component", "share")
    )
    weighted_sum = array(*(expr(f"sum(share * features[{i}])") for i in range(dim)))
    stats_df = (
        responsibilities_df.groupBy(key, "component")
        .agg(
            count("*").alias("n_points"),
            struct(F.sum("share").alias("count"), weighted_sum.alias("sum")).alias(
                "seen"
            ),
        )
        .groupBy(key)
        .agg(
            F.max("n_points").alias("n_points"),
            collect_in_order("component", "seen").alias("seen"),
        )
    )
    priors_df = stats_df.join(models.select(key, *PARAMETERS), key, "left").withColumns(
        {"had_model": isnotnull("weights")}
        | {
            name: coalesce(name, literal(getattr(fallback, name)))
            for name in PARAMETERS
        }
    )

    def adapt_mean(mean: Column, stats: Column) -> Column:
        total_weight = relevance + stats["count"]
        return zip_with(
            mean,
            stats["sum"],
            lambda prior, sum_x: (relevance * prior + sum_x) / total_weight,
        )

    return priors_df.withColumn("means", zip_with("means", "seen", adapt_mean)).drop(
        "seen"
    )
