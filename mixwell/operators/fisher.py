"""Encode each group of points as a fixed-length Fisher vector (Perronnin et al., 2010)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, isnotnull, transform

from mixwell.functions.barrier import with_computed_once
from mixwell.functions.density import linear_map
from mixwell.functions.vectors import total
from mixwell.model import Mixture
from mixwell.operators.gaussians import compute_zca_matrix
from mixwell.operators.scoring import score


def compute_fisher_vectors(points: DataFrame, model: Mixture, key: str) -> DataFrame:
    """Compute ``n_points``, ``gradients`` and ``codes`` over the valid points of each non-null key.

    ``gradients`` holds the per-feature gradients for each component's mean, then for each one's
    standard deviation. ``codes`` holds their L2-normalised signed square roots, or all zeros.
    """
    scored = score(points.filter(isnotnull(key)), model, "responsibilities")
    mean_gradients, std_gradients = [], []
    for j, weight in enumerate(model.weights):
        whitened = linear_map(model.means[j], compute_zca_matrix(model, j))
        scored = scored.withColumn(f"_u{j}", whitened)
        resp = col("responsibilities")[j]
        scale = 1 / math.sqrt(weight) if weight else 0.0
        for u in (col(f"_u{j}")[i] for i in range(model.dim)):
            mean_gradients.append(avg(resp * u) * scale)
            std_gradients.append(avg(resp * (u * u - 1)) * (scale / math.sqrt(2)))
    aggregated = scored.groupBy(key).agg(
        count("*").alias("n_points"),
        array(*mean_gradients, *std_gradients).alias("gradients"),
    )
    with_norm = with_computed_once(
        aggregated, _size=total(transform("gradients", lambda g: F.abs(g)))
    )
    codes_expr = (
        "transform(gradients, g -> IF(g = 0, 0D, signum(g) * sqrt(abs(g) / _size)))"
    )
    return with_norm.withColumn("codes", expr(codes_expr)).drop("_size")
