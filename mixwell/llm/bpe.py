"""Distributed byte-pair encoding (BPE) by tree reduction, and decoding.

A long text is split recursively at its midpoint, regardless of token boundaries. The leaves are
encoded in parallel and merged pairwise, bottom-up. Each merge re-encodes a window around the split
point, doubling the window until its first and last tokens match the existing tokens on each side.

The result is exact. A token sequence is the BPE encoding of its text if and only if every adjacent
token pair is the encoding of its own text (Berglund and van der Merwe, 2023), and after a merge
each such pair lies within the left side, the window or the right side.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from mixwell.functions.arrow import lengths, to_list_array
from mixwell.llm.arrays import sizes_to_bounds, from_byte_buffer, to_byte_buffer
from mixwell.llm.columns import make_arrow_udf, sanitize_utf8, row_key, to_struct_array
from mixwell.llm.vocabulary import END, Vocabulary

# BPE merging is quadratic, so pieces longer than this are also tree-encoded within a task.
PIECE_LEAF_BYTES = 128

# Maximum total size, in bytes, of the distinct pieces whose codes a task caches.
PIECE_CACHE_BYTES = 2**20


class PieceCache:
    """Per-task LFU cache of piece codes, which avoids re-encoding frequent pieces."""

    def __init__(self, max_bytes: int = PIECE_CACHE_BYTES) -> None:
        self._budget = max_bytes
        self.pieces = pa.array([], pa.binary())
        self._codes = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def codes(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the codes of each piece, passing only distinct cache misses to ``encode``."""
        n_cached = len(self.pieces)
        dict_encoded = pa.concat_arrays([self.pieces, pieces]).dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = dict_encoded.indices[n_cached:]
        codes = pa.concat_arrays([self._codes, encode(distinct[n_cached:])])
        use_counts = np.bincount(indices.to_numpy(), minlength=len(distinct))
        use_counts[:n_cached] += self._uses
        self.pieces, self._codes, self._uses = distinct, codes, use_counts
        sizes = np.diff(to_byte_buffer(distinct)[1])
        if sizes.sum() > self._budget:
            order = np.argsort(-use_counts)
            retained = order[np.cumsum(sizes[order]) <= self._budget // 2]
            # Decay the counts so that pieces from a new language or topic can evict stale entries.
            self.pieces, self._codes = distinct.take(retained), codes.take(retained)
            self._uses = (use_counts[retained] + 1) // 2
        return codes.take(indices)


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = 32_768
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicate rows and null ids.

    No special tokens are added, but those that appear literally in a text are recognised. Null or
    empty text yields no token ids. Texts of up to ``leaf_bytes`` are encoded without a shuffle;
    longer texts are split into leaves that are distributed across the cluster.
    """
    if leaf_bytes < 4:
        raise ValueError("a leaf must hold at least 4 bytes")
    cache = PieceCache()

    def encode_texts(texts: pa.Array) -> pa.Array:
        return _codes_to_token_ids(
            encode_marked(vocabulary, vocabulary.mark_all(texts.to_pylist()), cache)
        )

    is_long = octet_length(sanitize_utf8()) > leaf_bytes
    encoded_short = documents.filter(~is_long).select(
        "doc_id",
        make_arrow_udf(encode_texts, "array<int>")(sanitize_utf8()).alias("token_ids"),
    )
    return encoded_short.union(
        _encode_as_trees(documents.filter(is_long), vocabulary, leaf_bytes)
    )


def decode(
    token_ids: Column | str, vocabulary: Vocabulary, with_ids: bool = False
) -> Column:
    """Decode token ids to text with ``Vocabulary.decode``, preserving special tokens.

    If ``with_ids`` is set, return a struct of ``token_ids`` and ``text``. Spark runs a Python UDF
    on that struct in the same worker as the encoder and decoder, avoiding a JVM round trip.
    """

    def decode_with_ids(ids: pa.Array) -> pa.Array:
        return to_struct_array(token_ids=ids, text=vocabulary.decode(ids))

    if with_ids:
        return make_arrow_udf(
            decode_with_ids, "struct<token_ids: array<int>, text: string>"
        )(token_ids)
    return make_arrow_udf(vocabulary.decode, "string")(token_ids)


def _encode_as_trees(
    documents: DataFrame, vocabulary: Vocabulary, leaf_bytes: int
) -> DataFrame:
    def split_texts(texts: pa.Array) -> list[list[bytes]]:
        marked = vocabulary.mark_all(texts.to_pylist())
        return [split_into_leaves(text, leaf_bytes) for text in marked.to_pylist()]

    def merge_leaves(trees: pa.Array) -> pa.Array:
        return _codes_to_token_ids(
            merge_encoded_leaves(vocabulary, trees.flatten(), lengths(trees))
        )

    leaves_col = make_arrow_udf(split_texts, "array<binary>")(sanitize_utf8())
    leaves = (
        documents.select(
            row_key().alias("row"), posexplode(leaves_col).alias("position", "leaf")
        )
        .groupBy("row", "position", "leaf")
        .agg(F.count("*").alias("copies"))
    )
    encode = partial(encode_marked, vocabulary, known=PieceCache())
    codes = make_arrow_udf(encode, "array<int>")("leaf")
    trees = (
        leaves.select(
            "row", "copies", struct("position", codes.alias("codes")).alias("leaf")
        )
        .groupBy("row", "copies")
        .agg(sort_array(collect_list("leaf")).alias("leaves"))
    )
    token_ids = make_arrow_udf(merge_leaves, "array<int>")("leaves.codes")
    return (
        trees.select("row.doc_id", token_ids.alias("token_ids"), "copies")
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("copies")
    )


def split_into_leaves(marked: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively split marked text into leaves, never separating a piece from its ``END``."""
    if len(marked) <= leaf_bytes:
        return [marked]
    middle = len(marked) // 2
    middle += marked.startswith(END, middle)
    return split_into_leaves(marked[:middle], leaf_bytes) + split_into_leaves(
        marked[middle:], leaf_bytes
    )


def encode_marked(
    vocabulary: Vocabulary, marked: pa.Array, known: PieceCache | None = None
) -> pa.Array:
    """Return the codes of each marked text segment. ``known`` caches pieces across calls."""

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        is_long = np.diff(to_byte_buffer(pieces)[1]) > PIECE_LEAF_BYTES
        if not is_long.any():
            return vocabulary.merge(pieces)
        trees = [
            split_into_leaves(piece, PIECE_LEAF_BYTES)
            for piece in pieces.filter(is_long).to_pylist()
        ]
        leaves = vocabulary.merge(pa.array([leaf for tree in trees for leaf in tree]))
        long_codes = merge_encoded_leaves(vocabulary, leaves, list(map(len, trees)))
        short_then_long = pa.concat_arrays(
            [vocabulary.merge(pieces.filter(~is_long)), long_codes]
        )
        return short_then_long.take(np.argsort(np.argsort(is_long, kind="stable")))

    return _encode_distinct_pieces(marked, encode_pieces, known)


def merge_encoded_leaves(
    vocabulary: Vocabulary, leaves: pa.Array, leaf_counts: Sequence[int]
) -> pa.Array:
    """Merge encoded leaves, ``leaf_counts`` per tree, reducing all trees one level at a time."""
    nodes = (leaf.values.to_numpy() for leaf in leaves)
    trees = [list(islice(nodes, count)) for count in leaf_counts]
    while pairs := [pair for tree in trees for pair in zip(tree[::2], tree[1::2])]:
        merged = iter(_merge_encoded_pairs(vocabulary, pairs))
        trees = [
            [*islice(merged, len(tree) // 2), *tree[len(tree) // 2 * 2 :]]
            for tree in trees
        ]
    return _rows_to_list_array([root for (root,) in trees])


def _merge_encoded_pairs(
    vocabulary: Vocabulary, pairs: list[tuple[np.ndarray, np.ndarray]]
) -> list:
    merged: list[np.ndarray | None] = [None] * len(pairs)
    radius = 2
    while pending := [(i, *pair) for i, pair in enumerate(pairs) if merged[i] is None]:
        boundary_codes = _rows_to_list_array(
            [np.append(left[-radius:], right[:radius]) for _, left, right in pending]
        )
        windows = _encode_distinct_pieces(
            vocabulary.spell(boundary_codes), vocabulary.merge
        )
        for (i, left, right), window in zip(pending, windows):
            window_codes = window.values.to_numpy()
            left_matches = radius >= len(left) or window_codes[0] == left[-radius]
            right_matches = (
                radius >= len(right) or window_codes[-1] == right[radius - 1]
            )
            if left_matches and right_matches:
                merged[i] = np.concatenate(
                    [left[:-radius], window_codes, right[radius:]]
                )
        radius *= 2
    return merged


def _encode_distinct_pieces(
    marked: pa.Array,
    encode: Callable[[pa.Array], pa.Array],
    known: PieceCache | None = None,
) -> pa.Array:
    """Encode each distinct piece in a batch once, then concatenate the codes for each row."""
    data, bounds = to_byte_buffer(marked)
    is_boundary = np.append(False, data == ord(END))
    is_boundary[bounds] = True
    piece_bounds = np.flatnonzero(is_boundary)
    codes = (known or PieceCache()).codes(from_byte_buffer(data, piece_bounds), encode)
    return to_list_array(
        codes.flatten(),
        np.diff(sizes_to_bounds(lengths(codes))[np.searchsorted(piece_bounds, bounds)]),
    )


def _rows_to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return to_list_array(pa.array(np.concatenate(rows)), np.array(list(map(len, rows))))


def _codes_to_token_ids(codes: pa.Array) -> pa.Array:
    return to_list_array(pa.array(codes.flatten().to_numpy() >> 1), lengths(codes))
