"""Build a small weighted sample that approximates a table's log-likelihood under any mixture."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor, greatest, least, lit, log2, when

from mixwell.functions.density import distances_sq, linear_map
from mixwell.functions.draws import random_sort_key
from mixwell.functions.vectors import literal
from mixwell.model import Mixture
from mixwell.operators.gaussians import fit_gaussian
from mixwell.operators.sampling import sample_one_per_bucket

_GRID_AXES = 3
_GRID_REACH = 2.0
_GRIDDED_SHELLS = 4
_SHELLS = 48
MIN_SIZE = 2 * _SHELLS


def coreset(
    points: DataFrame, dim: int, size: int, row_id: str, seed: int = 1
) -> DataFrame:
    """Sample at most ``size`` valid points; ``weight`` is the number of points each represents.

    Sampling is stratified. Strata are shells of doubling squared distance from the global mean,
    with the inner shells split by a grid along the principal axes. A stratum's allocation grows
    with its size and distance, because distant points dominate the log-likelihood (Bachem, Lucic
    and Krause, 2018). The weights are whole numbers that sum to the number of input points.
    """
    if size < MIN_SIZE:
        raise ValueError(f"a coreset needs room for at least {MIN_SIZE} points")
    stratified = _with_strata(points, fit_gaussian(points, dim), size)
    strata = stratified.groupBy("stratum").count().toArrow()
    stratum_ids = strata["stratum"].to_numpy()
    counts = strata["count"].to_numpy()
    if counts.sum() <= size:
        return points.select(row_id, lit(1.0).alias("weight"), "features")
    importance = counts * (1 + 2.0 ** (stratum_ids % _SHELLS - 1))
    bucket_counts = np.zeros(stratum_ids.max() + 1)
    bucket_counts[stratum_ids] = (
        1 + (size - len(stratum_ids)) * importance // importance.sum()
    )
    candidates = stratified.withColumn("ticket", random_sort_key(seed, row_id))
    n_buckets = literal(bucket_counts)[col("stratum")].cast("int")
    sampled = sample_one_per_bucket(candidates, dim, "stratum", n_buckets, row_id)
    return sampled.select(
        row_id, col("lot_size").cast("double").alias("weight"), "features"
    )


def _with_strata(points: DataFrame, global_gaussian: Mixture, size: int) -> DataFrame:
    """Add ``stratum`` as ``cell * _SHELLS + shell``, with fewer than ``size`` distinct values."""
    n_axes = min(global_gaussian.dim, _GRID_AXES)
    n_bins = max(1, int((size / (4 * _GRIDDED_SHELLS)) ** (1 / n_axes)))
    expected_distance_sq = max(int(global_gaussian.factors.rank[0]), 1)
    projected = points.withColumns(
        {
            "_along": linear_map(
                global_gaussian.means[0], global_gaussian.whitening[0, -n_axes:]
            ),
            "_far": distances_sq(global_gaussian)[0] / expected_distance_sq,
        }
    )
    shell = least(ceil(log2(greatest("_far", lit(1.0)))), lit(_SHELLS - 1))
    cell = lit(0)
    for axis in range(n_axes):
        bin_index = floor((col("_along")[axis] / _GRID_REACH + 1) * (n_bins / 2))
        cell = cell * n_bins + least(greatest(bin_index, lit(0)), lit(n_bins - 1))
    effective_cell = when(col("_shell") < _GRIDDED_SHELLS, cell).otherwise(0)
    return projected.withColumn("_shell", shell).select(
        *points.columns,
        (effective_cell * _SHELLS + col("_shell")).cast("int").alias("stratum"),
    )
