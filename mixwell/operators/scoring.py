"""Add cluster labels, densities and responsibilities to a DataFrame without a shuffle.

The available scores are:

``cluster``           the most probable component, with ties broken by lowest index
``confidence``        that component's responsibility
``distance_sq``       the squared Mahalanobis distance from that component
``log_density``       the log of the mixture density, finite even where the density underflows
``log_joint``         per component, the log of weight times density
``responsibilities``  per component, its posterior probability

A point whose squared distances would overflow is first scaled down to ``_RESCALE_THRESHOLD``,
which preserves its direction and its most probable component. Distances and log densities are then
scaled back, so only they can be infinite.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, expr, isnotnull, when

from mixwell.functions import arrow, density, factors, kernels
from mixwell.functions.barrier import with_computed_once
from mixwell.functions.vectors import is_valid_vector, literal_sql, vector_sql
from mixwell.model import Mixture

SCORE_TYPES = {
    "cluster": "int",
    "confidence": "double",
    "distance_sq": "double",
    "log_density": "double",
    "log_joint": "array<double>",
    "responsibilities": "array<double>",
}

# Components of a per-row mixture unrolled for codegen. Any more are rare and run interpreted.
_UNROLLED_COMPONENTS = 4

_RESCALE_THRESHOLD = 1e100
_UNSCALE_SQL = "({}) / _shrink / _shrink"

# A batch subset: row indices, points (d, n), log peaks, and a squared-distance function -> (k, n).
_ScoreGroup = tuple[
    np.ndarray, np.ndarray, np.ndarray, Callable[[np.ndarray], np.ndarray]
]


def score(
    points: DataFrame,
    model: Mixture,
    *scores: str,
    prefix: str = "",
    features: str = "features",
) -> DataFrame:
    """Add the requested scores under a single model. They are null where ``features`` is invalid.

    ``features`` names an array column or a numeric scalar column.
    """
    schema = _build_score_schema(scores)
    vector = vector_sql(points, features)
    if density.can_unroll(model.k, model.dim):
        return _score_unrolled(points, vector, model, scores, prefix)

    def iter_groups(vectors: pa.Array) -> Iterator[_ScoreGroup]:
        indices = np.flatnonzero(arrow.lengths(vectors))
        x = arrow.to_dense(vectors.drop_null(), model.dim).T
        for chunk in arrow.chunks(
            len(indices), model.k * model.dim, arrow.OFFSET_VALUES
        ):
            yield indices[chunk], x[:, chunk], model.log_peaks[
                :, None
            ], model.distances_sq

    @arrow_udf(schema)
    def score_batch(vectors: pa.Array) -> pa.Array:
        return _build_score_structs(iter_groups(vectors), len(vectors), scores)

    valid_vector = when(is_valid_vector(vector, model.dim), expr(vector))
    return _with_struct_fields(points, score_batch(valid_vector), scores, prefix)


def score_with_terms(
    points: DataFrame,
    *scores: str,
    dim: int | None = None,
    features: str = "features",
    terms: str = "terms",
) -> DataFrame:
    """Add the requested scores under each row's mixture, given as ``mixture_terms`` in ``terms``.

    ``features`` must be valid for that mixture. If either is null, the scores are null. Passing a
    small ``dim`` keeps execution in the JVM; without ``dim``, rows may differ in dimension.
    """
    schema = _build_score_schema(scores)
    vector = vector_sql(points, features)
    if dim is not None and dim <= factors.MAX_UNROLLED_DIM:
        return _score_terms_unrolled(points, vector, terms, dim, scores).drop(terms)

    def distances_sq(
        means: np.ndarray, whitening: np.ndarray, x: np.ndarray
    ) -> np.ndarray:
        return kernels.squared_norms(
            np.einsum("nkad,nkd->kan", whitening, x.T[:, None] - means)
        )

    def iter_groups(vectors: pa.Array, packed: pa.Array) -> Iterator[_ScoreGroup]:
        for (dim, size), indices in arrow.group_row_indices(
            arrow.lengths(vectors), arrow.lengths(packed)
        ):
            if dim and size:
                log_peaks, means, whitening = factors.unpack_terms(
                    packed.take(indices), dim
                )
                x = arrow.to_dense(vectors.take(indices), dim).T
                yield indices, x, log_peaks.T, partial(distances_sq, means, whitening)

    @arrow_udf(schema)
    def score_batch(vectors: pa.Array, packed: pa.Array) -> pa.Array:
        return _build_score_structs(iter_groups(vectors, packed), len(vectors), scores)

    return _with_struct_fields(points, score_batch(expr(vector), terms), scores).drop(
        terms
    )


def log_likelihoods(
    points: DataFrame, models: Sequence[Mixture]
) -> list[tuple[int, float]]:
    """Compute the valid point count and total log density under each model in a single pass."""

    def count_and_sum(name: str) -> Column:
        return F.struct(count(name).alias("n_points"), F.sum(name).alias("total"))

    scored = points.select("features")
    for index, model in enumerate(models):
        scored = score(scored, model, "log_density", prefix=f"model{index}_")
    totals = scored.select(array(*(count_and_sum(name) for name in scored.columns[1:])))
    return (
        [(n_points, total or 0.0) for n_points, total in totals.first()[0]]
        if models
        else []
    )


def log_likelihood(points: DataFrame, model: Mixture) -> float:
    """Return the total log density of the valid points."""
    return log_likelihoods(points, [model])[0][1]


def _build_score_schema(scores: Sequence[str]) -> str:
    if not scores or not set(scores) <= SCORE_TYPES.keys():
        raise ValueError(f"choose scores from {list(SCORE_TYPES)}, not {list(scores)}")
    return ", ".join(f"{name} {SCORE_TYPES[name]}" for name in scores)


def _scale_factor_sql(x: Sequence[str], dim_sets: Iterable[Sequence[int]]) -> str:
    """Build SQL for the factor that scales at least one coordinate set within the threshold."""
    limit = literal_sql(_RESCALE_THRESHOLD)
    arg_lists = (
        ", ".join([limit, limit, *(f"abs({x[i]})" for i in dims)]) for dims in dim_sets
    )
    max_norms = ", ".join(f"greatest({args})" for args in arg_lists)
    return f"coalesce({limit} / least(double('inf'), double('inf'), {max_norms or limit}), 1D)"


def _score_unrolled(
    points: DataFrame, vector: str, model: Mixture, scores: Sequence[str], prefix: str
) -> DataFrame:
    """Score using SQL projections with one column per component. Unused columns are pruned."""

    def unroll(template: str) -> list[str]:
        return [template.format(j=j) for j in range(model.k)]

    x = [f"_x{i}" for i in range(model.dim)]
    coordinates = density.coordinates_sql(vector, model.dim)
    dim_sets = {
        tuple(np.flatnonzero(w.any(axis=0))) for w in model.whitening[model.weights > 0]
    }
    distances = [
        density.mahalanobis_sq_sql(x, *pair)
        for pair in zip(model.means, model.whitening)
    ]
    log_peaks = map(literal_sql, model.log_peaks)
    stages = [
        [f"{_scale_factor_sql(coordinates, sorted(dim_sets))} AS _shrink"],
        [f"{sql} * _shrink AS {name}" for sql, name in zip(coordinates, x)],
        [f"{sql} AS _distance{j}" for j, sql in enumerate(distances)],
        [
            f"{peak} - 0.5D * _distance{j} AS _joint{j}"
            for j, peak in enumerate(log_peaks)
        ],
        [f"greatest(double('-inf'), {', '.join(unroll('_joint{j}'))}) AS _best"],
        unroll("exp(_joint{j} - _best) AS _share{j}"),
        [f"{' + '.join(unroll('_share{j}'))} AS _total"],
    ]
    cluster_distance = (
        f"CASE _best {' '.join(unroll('WHEN _joint{j} THEN _distance{j}'))} END"
    )
    score_exprs = {
        "cluster": f"CASE _best {' '.join(unroll('WHEN _joint{j} THEN {j}'))} END",
        "confidence": "1D / _total",
        "distance_sq": _UNSCALE_SQL.format(cluster_distance),
        "log_density": _UNSCALE_SQL.format("_best + ln(_total)"),
        "log_joint": f"array({', '.join(unroll(_UNSCALE_SQL.format('_joint{j}')))})",
        "responsibilities": f"array({', '.join(unroll('_share{j} / _total'))})",
    }
    output_exprs = {prefix + name: score_exprs[name] for name in scores}
    return _apply_staged_projections(
        points, stages, is_valid_vector(vector, model.dim), output_exprs
    )


def _score_terms_unrolled(
    points: DataFrame, vector: str, terms: str, dim: int, scores: Sequence[str]
) -> DataFrame:
    """Score using an array of log joints, with one element per component of the row's mixture."""
    size = factors.term_size(dim)
    x = [f"_x{i}" for i in range(dim)]

    def interpreted_sql(start: int, x: Sequence[str]) -> str:
        offsets = f"sequence({start}, size({terms}) - 1, {size})"
        return f"transform({offsets}, _at -> {factors.term_log_joint_sql(x, terms, '_at')})"

    split = _UNROLLED_COMPONENTS * size
    unrolled = ", ".join(
        factors.term_log_joint_sql(x, terms, str(i)) for i in range(0, split, size)
    )
    log_joint = f"concat(array({unrolled}), IF(size({terms}) > {split}, {interpreted_sql(split, x)}, array()))"
    overflows = "abs(array_max(_direct)) >= double('inf')"
    stages = [
        [
            f"{sql} AS {name}"
            for sql, name in zip(density.coordinates_sql(vector, dim), x)
        ],
        [f"slice({log_joint}, 1, array_size({terms}) DIV {size}) AS _direct"],
        [f"IF({overflows}, {_scale_factor_sql(x, [range(dim)])}, 1D) AS _shrink"],
        [
            f"IF(_shrink < 1D, {interpreted_sql(0, [f'{v} * _shrink' for v in x])}, _direct) AS _joint"
        ],
        ["array_max(_joint) AS _best"],
        [
            "int(array_position(_joint, _best) - 1) AS _cluster",
            "aggregate(_joint, 0D, (so_far, joint) -> so_far + exp(joint - _best)) AS _total",
        ],
    ]
    score_exprs = {
        "cluster": "_cluster",
        "confidence": "1D / _total",
        "distance_sq": _UNSCALE_SQL.format(
            f"2D * ({terms}[_cluster * {size}] - _best)"
        ),
        "log_density": _UNSCALE_SQL.format("_best + ln(_total)"),
        "log_joint": f"transform(_joint, joint -> {_UNSCALE_SQL.format('joint')})",
        "responsibilities": "transform(_joint, joint -> exp(joint - _best) / _total)",
    }
    has_inputs = isnotnull(expr(vector)) & isnotnull(terms)
    return _apply_staged_projections(
        points, stages, has_inputs, {name: score_exprs[name] for name in scores}
    )


def _apply_staged_projections(
    points: DataFrame,
    stages: list[list[str]],
    is_valid: Column,
    output_exprs: dict[str, str],
) -> DataFrame:
    """Add ``output_exprs`` where ``is_valid``. They may use temporary columns from ``stages``."""
    staged = points
    for stage in stages:
        staged = staged.selectExpr("*", *stage)
    output_cols = {
        name: when(is_valid, expr(sql)) for name, sql in output_exprs.items()
    }
    return with_computed_once(staged, **output_cols).drop(
        *staged.columns[len(points.columns) :]
    )


def _with_struct_fields(
    points: DataFrame, struct: Column, names: Sequence[str], prefix: str = ""
) -> DataFrame:
    fields = {prefix + name: col("_scores")[name] for name in names}
    return (
        with_computed_once(points, _scores=struct).withColumns(fields).drop("_scores")
    )


def _compute_rescaled_distances(
    x: np.ndarray,
    log_peaks: np.ndarray,
    distances_sq: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray | float]:
    """Return squared distances and the scale factor applied to each point to avoid overflow."""
    distances = distances_sq(x)
    overflows = ~np.isfinite((log_peaks - 0.5 * distances).max(axis=0))
    if not overflows.any():
        return distances, 1.0
    scale = np.where(
        overflows,
        _RESCALE_THRESHOLD / np.abs(x).max(axis=0, initial=_RESCALE_THRESHOLD),
        1.0,
    )
    return distances_sq(x * scale), scale


def _build_score_structs(
    groups: Iterable[_ScoreGroup], n_rows: int, scores: Sequence[str]
) -> pa.Array:
    """Build a struct of scores for each row of a batch, or null for rows not in any group."""
    empty_group = np.zeros(0, dtype=int), np.zeros((1, 0)), np.zeros((1, 0)), np.square
    chunks = []
    positions = np.full(n_rows, -1)
    offset = 0
    for indices, x, log_peaks, distances_sq in chain([empty_group], groups):
        distances, scale = _compute_rescaled_distances(x, log_peaks, distances_sq)
        log_joint = log_peaks - 0.5 * distances
        log_density, responsibilities = kernels.posterior(log_joint)
        best_index = log_joint.argmax(axis=0), np.arange(len(indices))
        values = {
            "cluster": best_index[0].astype(np.int32),
            "confidence": responsibilities[best_index],
            "distance_sq": distances[best_index] / scale / scale,
            "log_density": log_density / scale / scale,
            "log_joint": (log_joint / scale / scale).T,
            "responsibilities": responsibilities.T,
        }
        columns = [arrow.from_dense(values[name]) for name in scores]
        chunks.append(pa.StructArray.from_arrays(columns, scores))
        positions[indices] = offset + best_index[1]
        offset += len(indices)
    return pa.concat_arrays(chunks).take(pa.array(positions, mask=positions < 0))
