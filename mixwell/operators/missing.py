"""Fitting and imputation for vectors with missing (null, NaN or infinite) entries.

Points are scored by the marginal density of their observed features, and missing values are
imputed by regression on those features (Ghahramani and Jordan, 1994). Each task processes rows
with the same missingness pattern together.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, expr, when

from mixwell.functions import arrow, kernels
from mixwell.model import Mixture
from mixwell.operators.blocks import Blocks
from mixwell.operators.em import Em, Sums


def count_missing_features(dim: int) -> Column:
    """Count the missing entries in ``features``, or return null if its length is not ``dim``."""
    present = (f"IF(abs(get(features, {i})) < double('inf'), 1, 0)" for i in range(dim))
    return when(array_size("features") == dim, expr(f"{dim} - {' - '.join(present)}"))


class _Imputation(NamedTuple):
    """Per-component imputations for points that share a missingness pattern."""

    rows: np.ndarray
    log_joint: np.ndarray
    filled: np.ndarray
    uncertainty: np.ndarray


def _iter_imputations(model: Mixture, x: np.ndarray) -> Iterator[_Imputation]:
    for pattern, row_indices in arrow.group_row_indices(*np.isfinite(x)):
        is_observed = np.array(pattern)
        x_observed = x[np.ix_(is_observed, row_indices)]
        cross_cov = model.covs[:, :, is_observed]
        marginal = Mixture(
            model.weights,
            model.means[:, is_observed],
            cross_cov[:, is_observed],
            model.cutoff,
        )
        slopes = cross_cov @ marginal.factors.precision
        imputed = model.means[..., None] + slopes @ kernels.offsets_from(
            marginal.means, x_observed
        )
        imputed[:, is_observed] = x_observed
        conditional_cov = (model.covs - slopes @ cross_cov.mT) * np.outer(
            ~is_observed, ~is_observed
        )
        yield _Imputation(
            row_indices, marginal.log_joint(x_observed), imputed, conditional_cov
        )


@dataclass(frozen=True, kw_only=True)
class MissingFeaturesEm(Em):
    """EM for vectors with missing values. Each vector needs at least one observed feature."""

    def blocks(self, points: DataFrame, dim: int) -> Blocks:
        return Blocks(points, dim, gaps=True)

    def sums(
        self, model: Mixture, centres: np.ndarray, x: np.ndarray, tags: np.ndarray
    ) -> Sums:
        is_complete = np.isfinite(x).all(axis=0)
        partial_sums = [
            super().sums(model, centres, x.compress(is_complete, axis=1), tags)
        ]
        for group in _iter_imputations(model, x.compress(~is_complete, axis=1)):
            log_density, responsibilities = kernels.posterior(group.log_joint)
            counts, first, second = kernels.weighted_sums(
                group.filled - centres[..., None], responsibilities
            )
            second += counts[:, None, None] * group.uncertainty
            partial_sums.append(
                Sums(len(group.rows), log_density.sum(), counts, first, second)
            )
        return Sums(*map(sum, zip(*partial_sums)))


def impute(points: DataFrame, model: Mixture) -> DataFrame:
    """Impute missing ``features`` with their conditional expectations, and add ``cluster``.

    Every vector must match the model's dimension and have at least one observed feature.
    """

    @arrow_udf("cluster int, features array<double>")
    def impute_batch(vectors: pa.Array) -> pa.Array:
        x = arrow.to_dense(vectors, model.dim).T
        clusters = np.zeros(len(vectors), np.int32)
        expected = np.empty(x.shape)
        for group in _iter_imputations(model, x):
            responsibilities = kernels.posterior(group.log_joint)[1]
            clusters[group.rows] = group.log_joint.argmax(axis=0)
            expected[:, group.rows] = np.einsum(
                "kn,kdn->dn", responsibilities, group.filled
            )
        features = arrow.from_dense(np.where(np.isfinite(x), x, expected).T)
        return pa.StructArray.from_arrays(
            [pa.array(clusters), features], ["cluster", "features"]
        )

    imputed_df = points.withColumn("_completed", impute_batch("features")).drop(
        "features"
    )
    return imputed_df.select("*", "_completed.*").drop("_completed")
