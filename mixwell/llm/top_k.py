"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all candidates onto a unit sphere, reducing maximum inner product search
to nearest neighbour search (Bachrach et al., 2014). Rows on both sides are assigned to the *cell*
of their nearest pivot. Per-cell statistics bound the distance from any query to its top k results,
and a candidate is replicated only to the groups of query cells that might need it.

Pruning is effective on clustered vectors. On uniformly distributed, high-dimensional vectors
nothing is pruned, and the join degrades to a cross join computed in tiles of bounded size.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from mixwell.functions.arrow import chunks, lengths
from mixwell.llm.arrays import sizes_to_group_ids, concat_ranges
from mixwell.llm.columns import make_arrow_udf, to_struct_array
from mixwell.operators.ranking import get_top_n_per_group
from mixwell.operators.sampling import sample_exactly
from mixwell.sources.tables import create_small_df
from mixwell.workspace import pin

# Approximate number of values per tile on each side: 16,384 vectors of dimension 64.
TILE_QUERY_VALUES = 2**20
TILE_CANDIDATE_VALUES = 2**20

_MATRIX_VALUES = 2**20
_ROUNDING_MARGIN = 1e-6
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: float = 256.0) -> Column:
    """Map each element to ``floor(scale * x)``, or to null if it is null, non-finite or too large."""

    def quantize_element(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_element)


def top_k_join(
    queries: DataFrame, candidates: DataFrame, k: int = 5, max_pivots: int = 1024
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Candidates
    with the query's own id are excluded, and ties are broken by the smaller id. If there are fewer
    than ``k`` candidates, all are returned.

    Shorter vectors are zero-padded. Rows are dropped if the id, the vector or any element is null,
    or if the vector's L2 norm is at least 2^31, where scores could overflow. Rows with the same id
    are deduplicated by keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    if (space := _Space.around(queries, candidates, max_pivots)) is None:
        return create_small_df(
            spark, [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    queries, candidates = space.place(queries, True), space.place(candidates, False)
    query_cells, candidate_cells = (
        _Cells.of(df, space) for df in (queries, candidates)
    )
    floors = _distance_lower_bounds(space, query_cells, candidates, k)
    groups, routes = _plan_tiles(space, query_cells, candidate_cells, floors)

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), count_col)

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    # Safe to broadcast: groups has at most max_pivots rows and routes at most max_pivots^2.
    tiled_queries = queries.join(
        broadcast(spark.createDataFrame(groups)), "cell"
    ).select(
        "group",
        hash_bucket("parts").alias("part"),
        explode_buckets("slices").alias("slice"),
        *queries.columns,
    )
    tiled_candidates = (
        candidates.join(broadcast(spark.createDataFrame(routes)), "cell")
        .filter("distance >= floor")
        .select(
            "group",
            explode_buckets("parts").alias("part"),
            hash_bucket("slices").alias("slice"),
            *queries.columns,
        )
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _compute_tile_top_k(query_table, candidate_table, space.dim, floors, k)

    tile_cols = ["group", "part", "slice"]
    tile_results = (
        tiled_queries.groupBy(*tile_cols)
        .cogroup(tiled_candidates.groupBy(*tile_cols))
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
    )
    ranked = get_top_n_per_group(
        tile_results, ["query_id"], [desc("score"), "vec_id"], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.filter(isnotnull("vec_id") & (_squared_norm() < 2.0**62))


def _pad_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    sizes = lengths(vectors)
    row = sizes_to_group_ids(sizes)
    column = concat_ranges(np.zeros_like(sizes), sizes)
    in_bounds = column < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _lift_to_unit_sphere(matrix: np.ndarray, radius: float | None) -> np.ndarray:
    """Map vectors onto the unit sphere by adding one coordinate.

    For candidates, ``radius`` bounds their norms. For queries, pass None to map them to the equator.
    """
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    if radius is None:
        return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
    return np.hstack(
        [matrix / radius, np.sqrt(np.maximum(1 - (norms / radius) ** 2, 0))]
    )


@dataclass(frozen=True)
class _Space:
    """The dimension shared by both inputs, the maximum candidate norm, and the lifted pivots."""

    dim: int
    radius: float
    pivots: np.ndarray

    @classmethod
    def around(
        cls, queries: DataFrame, candidates: DataFrame, max_pivots: int
    ) -> "_Space | None":
        max_dim = F.max(size("vector"))
        count, candidate_dim, max_squared_norm = candidates.agg(
            F.count("*"), max_dim, F.max(_squared_norm())
        ).first()
        (query_dim,) = queries.agg(max_dim).first()
        if not count or query_dim is None:
            return None
        dim = max(1, min(candidate_dim, query_dim))
        radius = max(1.0, math.sqrt(max_squared_norm))
        n_pivots = max(1, min(max_pivots, math.isqrt(count), _MATRIX_VALUES // dim))
        sampled = sample_exactly(candidates, n_pivots, "vec_id").select(
            F.slice("vector", 1, dim)
        )
        vectors = _pad_vectors(sampled.toArrow()[0].combine_chunks(), dim)
        return cls(
            dim, radius, _lift_to_unit_sphere(np.unique(vectors, axis=0), radius)
        )

    def place(self, df: DataFrame, is_query_side: bool) -> DataFrame:
        """Deduplicate by id, then add each row's ``cell`` and ``distance`` to that cell's pivot."""
        nearest_pivot_udf = make_arrow_udf(
            partial(self._nearest, radius=None if is_query_side else self.radius),
            "struct<cell: bigint, distance: double>",
        )
        deduplicated = df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        return pin(
            deduplicated.withColumn("at", nearest_pivot_udf("vector")).select(
                "vec_id", "vector", "at.*"
            )
        )

    def _nearest(self, vectors: pa.Array, radius: float | None) -> pa.Array:
        assignments = []
        for rows in chunks(len(vectors), max(self.pivots.shape), _MATRIX_VALUES):
            distances = _pairwise_distances(
                _lift_to_unit_sphere(_pad_vectors(vectors[rows], self.dim), radius),
                self.pivots,
            )
            assignments.append(
                to_struct_array(
                    cell=distances.argmin(axis=1), distance=distances.min(axis=1)
                )
            )
        return pa.concat_arrays(assignments)


@dataclass(frozen=True)
class _Cells:
    """Per-cell statistics: the row count and the maximum distance to the pivot."""

    sizes: np.ndarray
    reaches: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, space: _Space) -> "_Cells":
        summary = np.zeros((2, len(space.pivots)))
        for cell, *stats in (
            df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            summary[:, cell] = stats
        return cls(*summary)


def _distance_lower_bounds(
    space: _Space, queries: _Cells, candidates: DataFrame, k: int
) -> np.ndarray:
    """Return the matrix of lower bounds on pivot distance used to prune candidates.

    Queries in cell i can skip candidates in cell j whose pivot distance is below entry ``[i, j]``.
    The candidates nearest each pivot guarantee ``k + 1`` rows within ``search_radius`` of every
    query in a cell. The extra row allows for the query itself being among them.
    """
    nearest_to_pivot = get_top_n_per_group(
        candidates.select("cell", "distance"), ["cell"], ["distance"], k + 1
    )
    cell, distance, _ = (
        column.to_numpy() for column in nearest_to_pivot.toArrow().columns
    )
    pivot_distances = _pairwise_distances(space.pivots, space.pivots)
    knn_upper_bounds = [
        np.partition(row[cell] + distance, k)[k] if len(cell) > k else 4
        for row in pivot_distances
    ]
    search_radius = queries.reaches + knn_upper_bounds
    return (
        pivot_distances - (queries.reaches + search_radius + _ROUNDING_MARGIN)[:, None]
    )


def _plan_tiles(
    space: _Space, queries: _Cells, candidates: _Cells, floors: np.ndarray
) -> tuple[pa.Table, pa.Table]:
    """Group neighbouring query cells and route candidate cells to the groups that need them.

    In oversized groups, queries are partitioned into ``parts`` and candidates into ``slices``.
    """
    effective_dim = max(space.dim, 64)
    max_queries = max(1, TILE_QUERY_VALUES // effective_dim)
    max_candidates = max(1, TILE_CANDIDATE_VALUES // effective_dim)
    pivot_distances = _pairwise_distances(space.pivots, space.pivots)
    unassigned = np.flatnonzero(queries.sizes)
    groups, routes = [], []
    while len(unassigned):
        unassigned = unassigned[np.argsort(pivot_distances[unassigned[-1], unassigned])]
        n_cells = np.count_nonzero(np.cumsum(queries.sizes[unassigned]) <= max_queries)
        query_cells, unassigned = np.split(unassigned, [max(1, n_cells)])
        lower_bounds = floors[query_cells].min(axis=0)
        candidate_cells = np.flatnonzero(
            (candidates.sizes > 0) & (candidates.reaches >= lower_bounds)
        )
        layout = {
            "group": len(groups),
            "parts": math.ceil(queries.sizes[query_cells].sum() / max_queries),
            "slices": math.ceil(
                candidates.sizes[candidate_cells].sum() / max_candidates
            ),
        }
        for tables, cells in ((groups, query_cells), (routes, candidate_cells)):
            layout_cols = {
                name: np.full(len(cells), value) for name, value in layout.items()
            }
            tables.append(
                pa.table({"cell": cells, "floor": lower_bounds[cells], **layout_cols})
            )
    return (
        pa.concat_tables(groups).combine_chunks(),
        pa.concat_tables(routes).combine_chunks(),
    )


def _compute_tile_top_k(
    query_table: pa.Table,
    candidate_table: pa.Table,
    dim: int,
    floors: np.ndarray,
    k: int,
) -> pa.Table:
    query_table, candidate_table = query_table.sort_by("cell"), candidate_table.sort_by(
        "vec_id"
    )
    queries, candidates = (
        _pad_vectors(table["vector"].combine_chunks(), dim)
        for table in (query_table, candidate_table)
    )
    # Matrix multiplication is much faster in float64, and exact as long as no sum can reach 2^53.
    if (
        math.prod(
            np.linalg.norm(m, axis=1).max(initial=0) for m in (queries, candidates)
        )
        >= 2**52
    ):
        queries, candidates = queries.astype(np.int64), candidates.astype(np.int64)
    query_ids = query_table["vec_id"].to_numpy()
    query_cells = query_table["cell"].to_numpy()
    candidate_ids, cells, distances = (
        candidate_table[name].to_numpy() for name in ("vec_id", "cell", "distance")
    )
    results = [np.empty((3, 0), np.int64)]
    for rows in chunks(len(queries), len(candidates) + 1, _MATRIX_VALUES):
        unpruned = np.flatnonzero(
            distances >= floors[np.unique(query_cells[rows])].min(axis=0)[cells]
        )
        scores = (queries[rows] @ candidates[unpruned].T).astype(np.int64)
        scores[query_ids[rows, None] == candidate_ids[unpruned]] = _NO_SCORE
        query_idx, match_idx = np.nonzero(
            _top_k_mask(scores, k) & (scores != _NO_SCORE)
        )
        results.append(
            np.stack(
                [
                    query_ids[rows][query_idx],
                    candidate_ids[unpruned[match_idx]],
                    scores[query_idx, match_idx],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = k - np.count_nonzero(is_above, axis=1, keepdims=True)
    return is_above | (
        is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= n_remaining)
    )
