"""Remove passages duplicated from earlier documents, using relative Lempel-Ziv parsing.

A document's *reference* is every document with a smaller id, split into blocks that overlap by
``window - 1`` words. A distributed index maps each window of a document to an earlier block that
contains it. Only those blocks are joined to the document, which is greedily factorized against
them (Kuruppu, Puglisi and Zobel, 2010). No other block could extend the removed spans.

The index has two levels to avoid shuffling most windows. Consecutive windows that share an
*anchor* (their minimizer, or minimum n-gram hash) form a *run*. Runs whose anchor occurs in only
one document, and exact duplicates of earlier runs, are resolved at the first level. Only the
remaining *open* runs are indexed per window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from mixwell.functions.arrow import lengths
from mixwell.llm.arrays import (
    sizes_to_bounds,
    sizes_to_group_ids,
    range_hashes,
    concat_ranges,
)
from mixwell.llm.columns import ROW_KEY_TYPE, map_batches, sanitize_utf8, row_key
from mixwell.llm.tokens import split_words
from mixwell.workspace import pin, release

# Number of windows that start in each reference block.
BLOCK_WINDOWS = 128

_BLOCK_END = 0


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    For every row, returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word
    ranges, and the remaining ``text`` with its original whitespace. Windows are matched against
    the input, before any removal.

    Rows with the same id are never deduplicated against each other, and rows with a null id are
    excluded from matching. Words are compared before removal, so a hash collision cannot cause a
    false positive. It could hide a duplicate, with probability 1 in 2^64 per indexed window.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    # All three joins to the texts use this join key in one plan, so they share a single shuffle.
    texts = documents.select(row_key().alias("row"), sanitize_utf8().alias("text"))
    run_matches = _match_runs(texts, window)
    requests = (
        _run_block_requests(run_matches)
        .union(_window_block_requests(texts, run_matches, window))
        .distinct()
    )
    requested_blocks = requests.groupBy(col("source").alias("row")).agg(
        collect_set("block").alias("blocks")
    )
    blocks = map_batches(
        texts.join(requested_blocks.hint("merge"), "row"),
        partial(_extract_blocks, window=window, block_windows=BLOCK_WINDOWS),
        f"source {ROW_KEY_TYPE}, block bigint, words binary",
    )
    references = (
        requests.join(blocks.hint("merge"), ["source", "block"])
        .groupBy("row")
        .agg(collect_list("words").alias("reference"))
    )
    return map_batches(
        texts.join(references.hint("merge"), "row", "left"),
        partial(_remove_factors, window=window),
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "spans array<struct<start: int, end: int>>, text string",
    )


def find_long_factors(
    text: np.ndarray, reference: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return the ranges of ``text`` covered by greedy factors of at least ``window`` symbols.

    A standard parse resumes where a factor ends, which can split a long match across that boundary
    into two short ones. This parse resumes at the first window that crosses the boundary.
    """

    def hash_windows(symbols: np.ndarray) -> np.ndarray:
        starts = np.arange(len(symbols) - window + 1)
        return range_hashes(symbols, starts, starts + window)

    ref_hashes = hash_windows(reference)
    ref_starts = np.argsort(ref_hashes)
    text_hashes = hash_windows(text)
    low, high = (
        np.searchsorted(ref_hashes[ref_starts], text_hashes, side)
        for side in ("left", "right")
    )
    hits = np.flatnonzero(low < high)
    spans: list[tuple[int, int]] = []
    position = 0
    while (next_hit := np.searchsorted(hits, position)) < len(hits):
        start = int(hits[next_hit])
        end = start + _longest_match(
            text[start:], reference, ref_starts[low[start] : high[start]]
        )
        position = max(start, end - window) + 1
        if end - start >= window:
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] >= start else start, end)
            )
    return spans


def _longest_match(
    text: np.ndarray, reference: np.ndarray, ref_starts: np.ndarray
) -> int:
    """Return the length of the longest prefix of ``text`` found at any of ``ref_starts``.

    ``reference`` must end with a sentinel that never matches.
    """
    match_length = 0
    while len(chunk := text[match_length : match_length + 2 * BLOCK_WINDOWS]):
        offsets = ref_starts[:, None] + np.arange(
            match_length, match_length + len(chunk)
        )
        is_equal = reference.take(offsets, mode="clip") == chunk
        if not (still_matching := is_equal.all(axis=1)).any():
            return match_length + int(is_equal.argmin(axis=1).max())
        ref_starts = ref_starts[still_matching]
        match_length = match_length + len(chunk)
    return match_length


def _match_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return duplicate runs' source blocks (``repeats``) and ``open`` runs per row sharing an anchor.

    Each aggregate is pinned before it is joined, so adaptive query execution can split skewed keys.
    """
    runs = map_batches(
        texts.filter("NOT row.anonymous"),
        partial(_anchored_runs, window=window),
        f"row {ROW_KEY_TYPE}, anchor bigint, digest bigint, start int, windows int",
    )
    shared_anchors = pin(
        runs.groupBy("anchor")
        .agg(
            (F.min("row.doc_id") < F.max("row.doc_id")).alias("shared"),
            (F.min("digest") < F.max("digest")).alias("varied"),
        )
        .filter("shared")
        .drop("shared")
    )
    candidate_runs = pin(
        runs.join(shared_anchors.hint("merge"), "anchor").drop("anchor")
    )
    first_occurrences = pin(
        candidate_runs.groupBy("digest").agg(
            F.min(struct("row", "start")).alias("first")
        )
    )
    is_duplicate = col("first.row.doc_id") < col("row.doc_id")
    source_blocks = struct(
        col("first.row").alias("source"),
        expr(f"first.start div {BLOCK_WINDOWS}").alias("low"),
        expr(f"(first.start + windows - 1) div {BLOCK_WINDOWS}").alias("high"),
    )
    open_run = when(~is_duplicate & col("varied"), struct("start", "windows"))
    run_matches = pin(
        candidate_runs.join(first_occurrences.hint("merge"), "digest")
        .groupBy("row")
        .agg(
            collect_set(when(is_duplicate, source_blocks)).alias("repeats"),
            sort_array(collect_set(open_run)).alias("open"),
        )
    )
    release(shared_anchors, candidate_runs, first_occurrences)
    return run_matches


def _run_block_requests(run_matches: DataFrame) -> DataFrame:
    return run_matches.select("row", inline("repeats")).select(
        "row", "source", explode(sequence("low", "high")).alias("block")
    )


def _window_block_requests(
    texts: DataFrame, run_matches: DataFrame, window: int
) -> DataFrame:
    """Find the earliest block that contains each duplicated window of the open runs."""
    windows = map_batches(
        texts.join(
            run_matches.filter(size("open") > 0).select("row", "open").hint("merge"),
            "row",
        ),
        partial(_open_windows, window=window),
        f"row {ROW_KEY_TYPE}, digest bigint, start int",
    )
    # Deriving the join key from an aggregate reshuffles this side, so skewed keys can be split.
    first_occurrences = windows.groupBy(col("digest").alias("key")).agg(
        any_value("digest").alias("digest"),
        F.min(struct("row", "start")).alias("first"),
        F.max("row.doc_id").alias("last_id"),
    )
    duplicates = first_occurrences.filter("first.row.doc_id < last_id").select(
        "digest", "first"
    )
    return (
        windows.join(duplicates.hint("merge"), "digest")
        .filter("first.row.doc_id < row.doc_id")
        .selectExpr(
            "row", "first.row AS source", f"first.start div {BLOCK_WINDOWS} AS block"
        )
    )


def _anchored_runs(batch: pa.RecordBatch, window: int) -> dict:
    words = split_words(batch["text"])
    hashes = words.hashes()
    ngram_size = max(1, window // 4)
    positions = np.arange(len(hashes) - ngram_size + 1)
    min_hashes = range_hashes(hashes, positions, positions + ngram_size)
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while step := min(covered, ngrams_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    starts = words.window_starts(window)
    anchors = min_hashes[starts]
    text_indices = words.text_of(starts)
    run_starts = np.flatnonzero(
        (np.diff(text_indices, prepend=-1) != 0) | (anchors != np.roll(anchors, 1))
    )
    run_lengths = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    text_indices = text_indices[run_starts]
    return {
        "row": batch["row"].take(text_indices),
        "anchor": anchors[run_starts].view(np.int64),
        "digest": range_hashes(hashes, starts, starts + run_lengths + window - 1).view(
            np.int64
        ),
        "start": starts - words.bounds[text_indices],
        "windows": run_lengths,
    }


def _open_windows(batch: pa.RecordBatch, window: int) -> dict:
    words = split_words(batch["text"])
    run_starts, run_lengths = (
        field.to_numpy() for field in batch["open"].flatten().flatten()
    )
    text_indices = np.repeat(sizes_to_group_ids(lengths(batch["open"])), run_lengths)
    relative_starts = concat_ranges(run_starts, run_lengths)
    starts = relative_starts + words.bounds[text_indices]
    digests = range_hashes(words.hashes(), starts, starts + window)
    return {
        "row": batch["row"].take(text_indices),
        "digest": digests.view(np.int64),
        "start": relative_starts,
    }


def _extract_blocks(
    batch: pa.RecordBatch, window: int, block_windows: int
) -> list[dict]:
    blocks = []
    for document in batch.to_pylist():
        words = document["text"].encode().split()
        for block in document["blocks"]:
            block_words = words[
                block * block_windows : (block + 1) * block_windows + window - 1
            ]
            blocks.append(
                {
                    "source": document["row"],
                    "block": block,
                    "words": b" ".join(block_words),
                }
            )
    return blocks


def _remove_factors(batch: pa.RecordBatch, window: int) -> dict:
    words = split_words(batch["text"])
    block_words = split_words(batch["reference"].flatten())
    encoded = pa.concat_arrays(
        [words.as_bytes(), block_words.as_bytes()]
    ).dictionary_encode()
    symbols = encoded.indices.to_numpy().astype(np.uint64) + 1
    symbols, references = np.split(symbols, words.bounds[-1:])
    references = np.insert(references, block_words.bounds[1:], _BLOCK_END)
    reference_bounds = sizes_to_bounds(block_words.counts + 1)[
        sizes_to_bounds(lengths(batch["reference"]))
    ]
    texts = batch["text"].to_pylist()
    spans = [[] for _ in range(len(batch))]
    for i in np.flatnonzero(np.diff(reference_bounds)):
        word_slice = slice(*words.bounds[i : i + 2])
        reference = references[slice(*reference_bounds[i : i + 2])]
        spans[i] = find_long_factors(symbols[word_slice], reference, window)
        byte_start, byte_end = words.unit_bounds[i : i + 2]
        split_points = (
            np.append(words.starts[word_slice], byte_end)[
                np.array(spans[i], int).ravel()
            ]
            - byte_start
        )
        texts[i] = b"".join(
            np.split(words.units[byte_start:byte_end], split_points)[::2]
        ).decode()
    return {
        "doc_id": batch["row"].field("doc_id"),
        "n_words": words.counts,
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ],
        "spans": spans,
        "text": texts,
    }
