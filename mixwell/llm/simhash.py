"""Group near-duplicate documents by SimHash fingerprint, using pigeonhole blocking.

Split the 64 bits into ``d + m`` blocks. Two fingerprints within Hamming distance ``d`` match on at
least ``m`` whole blocks, so they share a bucket keyed by those blocks (Manku, Jain and Das Sarma,
2007). Only fingerprints are shuffled, and they are deduplicated first.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from mixwell.functions.arrow import lengths, to_list_array
from mixwell.llm.arrays import sizes_to_bounds, concat_ranges
from mixwell.llm.columns import make_arrow_udf, map_batches, sanitize_utf8, row_key
from mixwell.llm.components import find_component_roots
from mixwell.llm.tokens import split_words
from mixwell.operators.joins import LookupTable
from mixwell.workspace import pin, release

BITS = 64
SHINGLE_SEED = 42

# Larger buckets are split into slices of about this size. Each slice pair is compared separately.
SLICE_FINGERPRINTS = 2048


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text as a bigint.

    A bit is set if it is set in the XXH64 of more than half the shingles, so ties give 0. Shingles
    are word n-grams with ASCII letters lowercased. A text shorter than ``shingle_words`` is a
    single shingle, and a null or blank text has fingerprint 0.
    """
    return make_arrow_udf(
        partial(_compute_fingerprints, width=shingle_words), "bigint"
    )(sanitize_utf8(text))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_blocks: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``; empty texts get
    no special treatment. ``component_id`` is the minimum id in the row's connected component, and
    is null only if all ids in it are null. Increasing ``key_blocks`` gives more, smaller buckets
    without changing the result; 2 is suitable for up to ten billion documents.
    """
    grouped = _with_group_representatives(
        documents, shingle_words, max_distance, key_blocks
    )
    return grouped.select(
        "row.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_blocks: int = 2,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_counts = (
        _with_group_representatives(documents, shingle_words, max_distance, key_blocks)
        .groupBy("row", (col("row") == col("leader")).alias("leads"))
        .count()
    )
    duplicate_keys = LookupTable(
        key_counts.filter("NOT leads OR count > 1").drop("count"), ["row"]
    )
    keyed = documents.select(struct("*").alias("document"), row_key().alias("row"))
    flagged = duplicate_keys.attach_to(keyed, "row", "left")
    deduplicated = flagged.filter(isnull("leads"))
    if not duplicate_keys.table.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("leads").dropDuplicates(["row"])
        )
    return deduplicated.select("document.*")


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, key_blocks: int = 2
) -> DataFrame:
    """Return ``node`` to ``parent`` edges over distinct fingerprints, at most one per bucket member,
    that give the same connected components as linking all pairs within ``max_distance``.
    """
    masks = lit(_bucket_masks(max_distance, key_blocks)).cast("array<bigint>")
    bucketed = fingerprints.select(
        "fingerprint", posexplode(masks).alias("table", "mask")
    ).select(
        "table", col("fingerprint").bitwiseAND(col("mask")).alias("key"), "fingerprint"
    )
    bucket_cols = ["table", "key"]
    slice_counts = bucketed.groupBy(*bucket_cols).agg(
        ceil(count("*") / SLICE_FINGERPRINTS).alias("slices")
    )
    skewed_buckets = LookupTable(slice_counts.filter("slices > 1"), bucket_cols)
    n_slices = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("fingerprint"), n_slices)
    tiles = (
        skewed_buckets.attach_to(bucketed, "fingerprint", "left")
        .withColumn("other", explode(sequence(lit(0), n_slices - 1)))
        .groupBy(*bucket_cols, least(slice_id, "other"), greatest(slice_id, "other"))
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    find_links = partial(_spanning_links, max_distance=max_distance)
    # Spanning edges depend on row order, so pin them to avoid mixing output across task retries.
    return pin(
        map_batches(tiles.select("members"), find_links, "node bigint, parent bigint")
    )


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, key_blocks: int
) -> DataFrame:
    """Return each ``row`` key, its ``fingerprint``, and its group's minimum key as ``leader``."""
    fingerprinted = pin(
        documents.select(
            row_key().alias("row"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = pin(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("row").alias("first"), count("*").alias("rows")
        )
    )
    links = find_near_duplicate_links(distinct_fingerprints, max_distance, key_blocks)
    roots = find_component_roots(links).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("size")
    )
    representatives = LookupTable(groups.filter("size > 1").drop("size"), ["root"])
    fingerprint_lookup = LookupTable(
        representatives.attach_to(with_roots, "fingerprint").select(
            "fingerprint", "leader"
        ),
        ["fingerprint"],
    )
    release(distinct_fingerprints, links, representatives.table)
    return fingerprint_lookup.attach_to(fingerprinted, "row", "left").withColumn(
        "leader", coalesce("leader", "row")
    )


def _bucket_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``key_blocks`` blocks."""
    n_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or n_blocks > BITS:
        raise ValueError(
            f"cannot cut {BITS} bits into {max_distance} + {key_blocks} blocks"
        )
    block_masks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = np.array(list(map(sum, combinations(block_masks, key_blocks))), np.uint64)
    return masks.view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    joined_words = pc.binary_join(
        to_list_array(words.as_bytes(), words.bounds[-1:]), b" "
    )[0].as_py()
    offsets = sizes_to_bounds(words.ends - words.starts + 1)
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + width, np.repeat(words.bounds[1:], shingle_counts)
    )
    spans = zip(
        memoryview(offsets[shingle_starts]), memoryview(offsets[shingle_ends] - 1)
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined_words[start:end], SHINGLE_SEED) for start, end in spans),
        np.uint64,
    )
    non_empty = shingle_counts > 0
    text_starts = sizes_to_bounds(shingle_counts)[:-1][non_empty]
    result = np.zeros(len(texts), np.uint64)
    for bit in range(BITS):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, text_starts)
        result[non_empty] |= (2 * bit_counts > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return result.view(np.int64)


def _spanning_links(tiles: pa.RecordBatch, max_distance: int) -> dict:
    """Check pairwise Hamming distances per tile and link each member to its component's minimum."""
    sizes = lengths(tiles["members"])
    order = np.argsort(-sizes)
    fingerprints = tiles["members"].take(order).flatten().to_numpy()
    sizes = sizes[order]
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    bounds = sizes_to_bounds(sizes)
    roots = np.arange(len(nodes))
    for offset in range(1, sizes[0]):
        end = bounds[np.count_nonzero(sizes > offset)]
        matches = np.flatnonzero(
            np.bitwise_count(bits[: end - offset] ^ bits[offset:end]) <= max_distance
        )
        roots = _union_pairs(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with a vectorized union-find, keeping ``roots`` fully path-compressed."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
