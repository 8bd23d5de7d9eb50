"""Aggregations for weighted means and covariances.

Sufficient statistics are stored in a *sums* table with one row per group and component:

``n_points``        the number of rows in the group
``log_likelihood``  their total log density, if the weights come from a model
``origin``          the component's mean in that model
``centre``          the reference point for offsets
``soft_count``      the component's total weight
``first``           the weighted sum of offsets
``second``          the weighted sum of their outer products, in row-major order

Weights and means are accurate for any centre, but covariances need a centre near the data mean
for numerical stability. ``reestimate`` and ``compute_centred_sums`` find such centres, and
``merge_sums`` preserves this property.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    raise_error,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from mixwell.functions import arrow, density, kernels
from mixwell.functions.aggregates import collect_in_order, sum_arrays_elementwise
from mixwell.functions.vectors import literal, literal_sql, subtract
from mixwell.model import Mixture
from mixwell.operators.em import Em, Sums
from mixwell.operators.joins import LookupTable
from mixwell.operators.scoring import score

# Optional column with the flattened centres of each point's group. If absent, the origins are used.
_CENTRES = "_centres"


def compute_weighted_sums(
    points: DataFrame, weights_col: str, centres: np.ndarray, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the sums table for valid points, given an array column of per-centre weights."""
    k, dim = centres.shape
    if density.can_unroll(k, dim):
        sums_df = _compute_sums_unrolled(
            points.withColumn("log_density", lit(0.0)), weights_col, centres, by
        )
    else:
        sums_df = _compute_sums_batched(
            points.select(*by, "features", weights_col),
            lambda batch, _x: (np.zeros(0), arrow.to_dense(batch[weights_col], k).T),
            centres,
            by,
        )
    return sums_df.withColumn("log_likelihood", lit(None).cast("double"))


def compute_component_sums(
    points: DataFrame, model: Mixture, by: Sequence[str] = (), hard: bool = False
) -> DataFrame:
    """Compute the sums table for valid points, weighted by their responsibilities under ``model``.

    With ``hard``, each point is assigned entirely to its most probable component instead.
    """
    if density.can_unroll(model.k, model.dim):
        scored_df = score(
            points, model, "log_density", "cluster" if hard else "responsibilities"
        )
        if hard:
            one_hot = array(
                *((col("cluster") == j).cast("double") for j in range(model.k))
            )
            scored_df = scored_df.withColumn("responsibilities", one_hot)
        return _compute_sums_unrolled(scored_df, "responsibilities", model.means, by)

    def compute_weights(
        _batch: pa.RecordBatch, x: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        log_joint = model.log_joint(x)
        log_density, responsibilities = kernels.posterior(log_joint)
        return log_density, (
            np.eye(model.k)[:, log_joint.argmax(axis=0)] if hard else responsibilities
        )

    centre_cols = [_CENTRES] * (_CENTRES in points.columns)
    return _compute_sums_batched(
        points.select(*by, "features", *centre_cols), compute_weights, model.means, by
    )


def compute_centred_sums(
    points: DataFrame, model: Mixture, by: Sequence[str]
) -> DataFrame:
    """Run ``compute_component_sums`` centred on each non-null group's own component means.

    An initial pass computes those means.
    """
    centre = when(col("soft_count") > 0, col("mean")).otherwise(col("centre"))
    centres_df = (
        with_estimates(compute_component_sums(points, model, by))
        .groupBy(*by)
        .agg(flatten(collect_in_order("component", centre)).alias(_CENTRES))
    )
    return compute_component_sums(
        LookupTable(centres_df, by).attach_to(points, "features"), model, by
    )


def reestimate(
    points: DataFrame, model: Mixture, hard: bool = False
) -> tuple[Mixture, Sums]:
    """Run one EM update on valid points and return the updated model and its sums.

    Empty input sets all weights to 0. If the points lie far from the model's means, a second pass
    recomputes the sums centred on the updated means.
    """
    sums = collect_sums(compute_component_sums(points, model, hard=hard))
    updated = update_model(model, sums)
    if sums.n_points and sums.is_off_centre():
        recentred_df = points.withColumn(_CENTRES, literal(updated.means.ravel()))
        sums = collect_sums(compute_component_sums(recentred_df, model, hard=hard))
        updated = update_model(updated, sums)
    return updated, sums


def estimate_components(
    points: DataFrame, model: Mixture, hard: bool = False
) -> DataFrame:
    """Run ``reestimate`` and return a table of ``component``, ``soft_count``, ``mean`` and ``cov``.

    Mean and covariance entries are null for zero-weight components.
    """
    updated, sums = reestimate(points, model, hard)
    counts = sums.counts if sums.n_points else np.zeros(model.k)
    table = pa.table(
        {
            "component": np.arange(model.k, dtype=np.int32),
            "soft_count": counts,
            "mean": arrow.from_dense(updated.means),
            "cov": arrow.from_dense(updated.covs),
        }
    )
    null_if_empty_sql = "transform({}, value -> IF(soft_count > 0, value, NULL))"
    return points.sparkSession.createDataFrame(table).selectExpr(
        "component",
        "soft_count",
        f"{null_if_empty_sql.format('mean')} AS mean",
        f"transform(cov, line -> {null_if_empty_sql.format('line')}) AS cov",
    )


def pool_estimates(
    first: Mixture, n_first: int, second: Mixture, n_second: int
) -> Mixture:
    """Combine the estimates from two sets of points into a pooled estimate (Chan et al., 1979)."""
    second_counts = n_second * second.weights
    counts = n_first * first.weights + second_counts
    divisor = np.where(counts > 0, counts, 1)
    second_frac = (second_counts / divisor)[:, None]
    first_frac = np.where(counts > 0, n_first * first.weights / divisor, 1)[:, None]
    delta = second.means - first.means
    means = np.where(
        second_frac > first_frac,
        second.means - first_frac * delta,
        first.means + second_frac * delta,
    )
    between_cov = (first_frac * second_frac)[:, None] * (
        delta[:, :, None] * delta[:, None, :]
    )
    covs = (
        first_frac[:, None] * first.covs
        + second_frac[:, None] * second.covs
        + between_cov
    )
    return Mixture(counts / max(n_first + n_second, 1), means, covs, first.cutoff)


def _compute_sums_unrolled(
    points: DataFrame, weights_col: str, origins: np.ndarray, by: Sequence[str]
) -> DataFrame:
    """Compute the sums table with one scalar aggregate per distinct sum, compiled with the scan."""
    k, dim = origins.shape
    x = density.coordinates_sql("features", dim)
    w = density.coordinates_sql(weights_col, k)
    agg_exprs = ["count(*) AS n_points", "sum(log_density) AS log_likelihood"]
    input_exprs = ["log_density"]
    count_exprs = []
    first_exprs = []
    second_exprs = []
    centres, flat_centres = list(map(literal_sql, origins.ravel())), literal_sql(
        origins.ravel()
    )
    if _CENTRES in points.columns:
        centres = density.coordinates_sql(_CENTRES, k * dim)
        input_exprs += [f"{sql} AS _c{idx}" for idx, sql in enumerate(centres)]
        agg_exprs += [f"max(_c{idx}) AS _c{idx}" for idx in range(k * dim)]
        flat_centres = _array_sql(f"_c{idx}" for idx in range(k * dim))
    for c in range(k):
        input_exprs.append(f"{w[c]} AS _w{c}")
        input_exprs += [
            f"{x[i]} - {centres[c * dim + i]} AS _o{c}_{i}" for i in range(dim)
        ]
        agg_exprs.append(f"sum(_w{c}) AS _n{c}")
        agg_exprs += [f"sum(_w{c} * _o{c}_{i}) AS _f{c}_{i}" for i in range(dim)]
        agg_exprs += [
            f"sum(_w{c} * _o{c}_{i} * _o{c}_{j}) AS _s{c}_{i}_{j}"
            for i, j in combinations_with_replacement(range(dim), 2)
        ]
        count_exprs.append(f"coalesce(_n{c}, 0D)")
        first_exprs.append(_array_sql(f"_f{c}_{i}" for i in range(dim)))
        second_exprs.append(
            _array_sql(
                f"_s{c}_{min(idx)}_{max(idx)}" for idx in product(range(dim), repeat=2)
            )
        )
    # Use separate arrays instead of an array of structs so Spark can prune unused aggregates.
    return (
        points.selectExpr(*by, *input_exprs)
        .groupBy(*by)
        .agg(*map(expr, agg_exprs))
        .selectExpr("*", f"posexplode({literal_sql(origins)}) AS (component, origin)")
        .selectExpr(
            *by,
            "n_points",
            "log_likelihood",
            "component",
            "origin",
            f"slice({flat_centres}, 1 + component * {dim}, {dim}) AS centre",
            f"{_array_sql(count_exprs)}[component] AS soft_count",
            f"{_array_sql(first_exprs)}[component] AS first",
            f"{_array_sql(second_exprs)}[component] AS second",
        )
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _compute_sums_batched(
    points: DataFrame,
    weight_fn: Callable[[pa.RecordBatch, np.ndarray], tuple[np.ndarray, np.ndarray]],
    origins: np.ndarray,
    by: Sequence[str],
) -> DataFrame:
    """Compute the sums table with matrix products on Arrow batches.

    ``weight_fn`` returns the log densities and weights for a batch.
    """
    (k, dim), has_centres = origins.shape, _CENTRES in points.columns

    def aggregate_group(group: pa.RecordBatch) -> pa.RecordBatch:
        centres = (
            arrow.to_dense(group[_CENTRES][:1], k, dim)[0] if has_centres else origins
        )
        log_likelihood = 0.0
        sums = np.zeros((k, 1 + dim + dim * dim))
        for chunk in arrow.chunks(len(group), k * dim, arrow.OFFSET_VALUES):
            x = np.ascontiguousarray(arrow.to_dense(group[chunk]["features"], dim).T)
            log_density, weights = weight_fn(group[chunk], x)
            moments = kernels.weighted_sums(kernels.offsets_from(centres, x), weights)
            log_likelihood += log_density.sum()
            sums += np.column_stack([moment.reshape(k, -1) for moment in moments])
        return pa.record_batch(
            {name: pa.repeat(group[name][0], k) for name in by}
            | {
                "n_points": np.full(k, len(group)),
                "log_likelihood": np.full(k, log_likelihood),
                "component": np.arange(k, dtype=np.int32),
                "centre": arrow.from_dense(centres),
                "sums": arrow.from_dense(sums),
            }
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            aggregate_group(group)
            for batch in batches
            for group in _iter_groups(batch, by)
        )

    sums_ddl = (
        "n_points bigint, log_likelihood double, component int, centre array<double>, "
        "sums array<double>"
    )
    schema = StructType(
        [*points.select(*by).schema.toNullable(), *StructType.fromDDL(sums_ddl)]
    )
    totals_df = (
        points.mapInArrow(pre_aggregate, schema)
        .groupBy(*by, "component")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.sum("log_likelihood").alias("log_likelihood"),
            F.first("centre").alias("centre"),
            sum_arrays_elementwise("sums").alias("sums"),
        )
    )
    return totals_df.select(
        *by,
        "n_points",
        "log_likelihood",
        "component",
        literal(origins)[col("component")].alias("origin"),
        "centre",
        col("sums")[0].alias("soft_count"),
        F.slice("sums", 2, dim).alias("first"),
        F.slice("sums", 2 + dim, dim * dim).alias("second"),
    )


def _iter_groups(batch: pa.RecordBatch, by: Sequence[str]) -> Iterator[pa.RecordBatch]:
    if not by:
        return iter([batch])
    codes = [batch[name].dictionary_encode("encode").indices.to_numpy() for name in by]
    return (
        batch.take(row_indices) for _, row_indices in arrow.group_row_indices(*codes)
    )


def merge_sums(sums_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up a sums table into coarser groups.

    Each group and component is recentred on the centre of its row with the largest ``soft_count``.
    """
    shared_centre = max_by("centre", "soft_count").over(
        Window.partitionBy(*by, "component")
    )
    i, j = "at DIV size(first)", "at % size(first)"
    recentred_df = (
        sums_df.withColumn("_shared", shared_centre)
        .withColumn("_move", subtract("centre", "_shared"))
        .withColumn(
            "_first", expr("zip_with(first, _move, (sum, by) -> sum + soft_count * by)")
        )
        .withColumn(
            "_second",
            expr(
                "transform(second, (sum, at) -> "
                f"sum + _move[{i}] * _first[{j}] + first[{i}] * _move[{j}])"
            ),
        )
    )
    merged_df = recentred_df.groupBy(*by, "component").agg(
        F.sum("n_points").alias("n_points"),
        F.sum("log_likelihood").alias("log_likelihood"),
        F.min("origin").alias("origin"),
        F.max("origin").alias("_other_origin"),
        F.first("_shared").alias("centre"),
        F.sum("soft_count").alias("soft_count"),
        sum_arrays_elementwise("_first").alias("first"),
        sum_arrays_elementwise("_second").alias("second"),
    )
    centre = when(col("origin") == col("_other_origin"), col("centre")).otherwise(
        raise_error("sums taken under different models cannot be merged")
    )
    return merged_df.withColumn("centre", centre).drop("_other_origin")


def compute_rolling_sums(daily_df: DataFrame, days: int) -> DataFrame:
    """Merge sums over a trailing window of ``days`` calendar days ending on each input ``day``."""
    window_end = explode(sequence("day", date_add("day", days - 1)))
    merged_df = merge_sums(daily_df.withColumn("day", window_end), ["day"])
    return merged_df.join(daily_df.select("day"), "day", "left_semi")


def with_estimates(sums_df: DataFrame) -> DataFrame:
    """Add ``weight``, ``mean`` and ``cov`` to a sums table.

    Mean and covariance entries are null for zero-weight components. The covariance is centred on
    the new mean and normalised by the total weight.
    """
    moment_sql = "try_divide(second[i * size(first) + j], soft_count)"
    cov_sql = f"IF(abs({moment_sql} - a * b) < {kernels.CANCELLATION_TOLERANCE}D * abs({moment_sql}), 0D, {moment_sql} - a * b)"
    return (
        sums_df.selectExpr(
            "*", "transform(first, v -> try_divide(v, soft_count)) AS _shift"
        )
        .selectExpr(
            "*",
            "try_divide(soft_count, n_points) AS weight",
            "zip_with(centre, _shift, (a, b) -> a + b) AS mean",
            f"transform(_shift, (a, i) -> transform(_shift, (b, j) -> {cov_sql})) AS cov",
        )
        .drop("_shift")
    )


def collect_sums(sums_df: DataFrame) -> Sums:
    """Collect an ungrouped sums table (one row per component) into NumPy arrays."""
    rows = sorted(sums_df.collect(), key=lambda row: row["component"])
    if not rows or not rows[0]["n_points"]:
        return Sums(0, 0.0, *np.empty((3, 0)))
    counts, first, second = (
        np.array([row[name] for row in rows])
        for name in ("soft_count", "first", "second")
    )
    totals = rows[0]["n_points"], rows[0]["log_likelihood"]
    return Sums(*totals, counts, first, second.reshape(*first.shape, -1))


def update_model(model: Mixture, sums: Sums, em: Em = Em()) -> Mixture:
    """Apply one EM update from ``compute_component_sums``. Empty input sets all weights to 0."""
    if not sums.n_points:
        return Mixture(np.zeros(model.k), model.means, model.covs, model.cutoff)
    return em.update(model, model.means, sums)
