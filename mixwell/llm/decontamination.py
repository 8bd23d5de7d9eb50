"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Documents and benchmark items are joined on *seeds*, the hashes of ``min_match`` consecutive terms.
Each pair that shares enough seeds is tiled by repeatedly marking the longest common run of unmarked
terms on both sides. Tiles may appear in any order, so reordered items are still detected.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    size,
    struct,
    when,
    xxhash64,
)

from mixwell.functions.arrow import to_list_array
from mixwell.llm.arrays import range_hashes, concat_ranges
from mixwell.llm.columns import (
    ROW_KEY_TYPE,
    make_arrow_udf,
    map_batches,
    sanitize_utf8,
    row_key,
    to_struct_array,
)
from mixwell.llm.tokens import Tokens, split_terms
from mixwell.operators.joins import LookupTable
from mixwell.workspace import pin, release

# Cap the seed Bloom filter at 16 MB. Past the cap, more seeds only raise the false positive rate.
MAX_FILTER_WORDS = 2**21
_FILTER_SHIFTS = (0, 6, 12)

_EXCERPT_TYPE = "array<struct<term: string, position: int, start: int, end: int>>"
_TILES_TYPE = "array<struct<start: int, end: int, item_position: int, n_terms: int>>"
_MARKED_IN_ITEM, _MARKED_IN_TEXT = 0, 1


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return each document-item pair whose tiles cover at least ``min_coverage`` of the item.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, ``coverage``
    and ``tiles``. Each tile holds its code point offsets in the document and its starting term
    position in the item. Matching ignores case and punctuation. Ties between equally long matches
    are broken by earliest position in the item, then in the document.

    Null texts and texts with fewer than ``min_match`` terms never match. Null ids are reported
    as null. Both inputs are deduplicated on id and text.
    """
    leaks = _match_benchmark_items(documents, benchmark, min_match, min_coverage)
    return leaks.select("row.doc_id", "item_id", "coverage", "tiles")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return all other rows unchanged."""
    leaks = _match_benchmark_items(documents, benchmark, min_match, min_coverage)
    leak_counts = LookupTable(
        leaks.groupBy("row").agg(count("*").alias("leaks")), ["row"]
    )
    keyed = documents.select(struct("*").alias("document"), row_key().alias("row"))
    return (
        leak_counts.attach_to(keyed, "row", "left")
        .filter(isnull("leaks"))
        .select("document.*")
    )


def greedy_string_tiling(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two sequences as (start in item, start in text, length), longest first.

    Each iteration binary-searches for the longest length at which unmarked windows share a rolling
    Karp-Rabin hash, which avoids comparing all pairs of positions in repetitive sequences.
    """
    term_ids = {term: term_id for term_id, term in enumerate(item, 2)}
    left = np.array([term_ids[term] for term in item], np.uint64)
    right = np.array([term_ids.get(term, _MARKED_IN_TEXT) for term in text], np.uint64)

    def hash_windows(values: np.ndarray, length: int) -> list[int]:
        starts = np.arange(len(values) - length + 1)
        return range_hashes(values, starts, starts + length).tolist()

    def has_no_match(length: int) -> bool:
        return set(hash_windows(left, length)).isdisjoint(hash_windows(right, length))

    tiles = []
    candidate_lengths = range(min_match, min(len(left), len(right)) + 1)
    while candidate_lengths := candidate_lengths[
        : bisect_left(candidate_lengths, True, key=has_no_match)
    ]:
        length = candidate_lengths[-1]
        starts_by_hash = defaultdict(deque)
        for j, window_hash in enumerate(hash_windows(right, length)):
            starts_by_hash[window_hash].append(j)
        for i, window_hash in enumerate(hash_windows(left, length)):
            window = left[i : i + length]
            while starts_by_hash[window_hash] and _MARKED_IN_ITEM not in window:
                j = starts_by_hash[window_hash].popleft()
                if np.array_equal(window, right[j : j + length]):
                    window[:], right[j : j + length] = _MARKED_IN_ITEM, _MARKED_IN_TEXT
                    tiles.append((i, j, length))
        candidate_lengths = range(
            min_match, min(length, np.count_nonzero(left != _MARKED_IN_ITEM) + 1)
        )
    return tiles


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    tokenize = make_arrow_udf(
        partial(_tokenize_items, width=min_match),
        "struct<terms: array<string>, seeds: array<bigint>>",
    )
    items = pin(
        benchmark.select(col("item_id").cast("bigint"), sanitize_utf8().alias("text"))
        .distinct()
        .select(
            struct("item_id", xxhash64("text")).alias("item"),
            tokenize("text").alias("split"),
        )
        .select("item", "split.*")
    )
    seed_index = _build_seed_index(items, min_match, min_coverage)
    extract_excerpts = partial(
        _extract_excerpts, seed_filter=_build_seed_bloom_filter(items), width=min_match
    )
    excerpts = pin(
        map_batches(
            documents.select(row_key().alias("row"), sanitize_utf8().alias("text")),
            extract_excerpts,
            f"row {ROW_KEY_TYPE}, seeds array<bigint>, excerpt {_EXCERPT_TYPE}",
        ).dropDuplicates(["row"])
    )
    document_seeds = excerpts.select(
        "row", explode(array_distinct("seeds")).alias("seed")
    )
    candidates = (
        seed_index.attach_to(document_seeds, "row")
        .groupBy("row", "item", "needed")
        .agg(F.sum("places").alias("found"))
        .filter("found >= needed")
        .join(excerpts, "row")
    )
    item_terms = LookupTable(items.select("item", "terms"), ["item"])
    release(items)
    pairs = item_terms.attach_to(candidates, "row").select(
        "row", "item.item_id", "terms", "excerpt"
    )
    return map_batches(
        pairs,
        partial(_tile_pairs, min_match=min_match, min_coverage=min_coverage),
        f"row {ROW_KEY_TYPE}, item_id bigint, coverage double, tiles {_TILES_TYPE}",
    )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> LookupTable:
    """Build an inverted index from seeds to benchmark items.

    ``places`` counts a seed's occurrences in an item, and ``needed`` is the number of occurrences
    a document must match before the pair is tiled.

    Tiles that cover c terms contain at least ``c / min_match`` seeds, so one fewer than that can
    be pruned from the index without missing a leak. Pruning the seeds shared by the most items
    prevents common phrases from joining every document to every item.
    """
    min_seed_matches = ceil(size("terms") * min_coverage / min_match - 1e-9)
    seeds = (
        items.select(
            "item", min_seed_matches.alias("needed"), explode("seeds").alias("seed")
        )
        .groupBy("item", "needed", "seed")
        .agg(count("*").alias("places"))
    )
    shared_seeds = LookupTable(
        seeds.groupBy("seed").count().filter("count > 1"), ["seed"]
    )
    item_window = Window.partitionBy("item")
    running_count = F.sum("places").over(item_window.orderBy(desc("count"), "seed"))
    pruned_count = F.sum(when(col("spare"), col("places")).otherwise(0)).over(
        item_window
    )
    seed_index = LookupTable(
        shared_seeds.attach_to(seeds, "item", "left")
        .withColumn("spare", isnotnull("count") & (running_count < col("needed")))
        .withColumn("needed", col("needed") - pruned_count)
        .filter("NOT spare")
        .select("seed", "item", "places", "needed"),
        ["seed"],
    )
    release(shared_seeds.table)
    return seed_index


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets three bits of one 64-bit word."""
    seeds = items.select(explode("seeds").alias("seed"))
    words = np.zeros(min(MAX_FILTER_WORDS, 4 * seeds.count() + 1), np.uint64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int((seed >>> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    word_index = expr(f"(seed >>> 32) % {len(words)}")
    word_masks = seeds.groupBy(word_index).agg(bit_or(expr(mask_sql))).toArrow()
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy().view(np.uint64)
    return words


def _hash_seeds(terms: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts = terms.window_starts(width)
    return starts, range_hashes(terms.hashes(), starts, starts + width)


def _tokenize_items(texts: pa.Array, width: int) -> pa.Array:
    terms = split_terms(texts)
    seeds = pa.array(_hash_seeds(terms, width)[1].view(np.int64))
    return to_struct_array(
        terms=to_list_array(
            pa.array(terms.spell(slice(None)), pa.string()), terms.counts
        ),
        seeds=to_list_array(seeds, np.maximum(terms.counts - width + 1, 0)),
    )


def _extract_excerpts(
    batch: pa.RecordBatch, seed_filter: np.ndarray, width: int
) -> dict:
    """Extract each document's seeds that pass the Bloom filter, and the terms they cover.

    No other terms can be part of a tile.
    """
    terms = split_terms(batch["text"])
    starts, seeds = _hash_seeds(terms, width)
    words = seed_filter[(seeds >> 32) % len(seed_filter)]
    in_filter = np.all(
        [(words >> ((seeds >> shift) & 63)) & 1 for shift in _FILTER_SHIFTS], axis=0
    )
    starts, seeds = starts[in_filter], seeds[in_filter]
    matched_rows, seed_counts = np.unique(terms.text_of(starts), return_counts=True)
    term_indices = np.unique(concat_ranges(starts, np.full(len(starts), width)))
    term_rows = terms.text_of(term_indices)
    excerpts = to_struct_array(
        term=pa.array(terms.spell(term_indices), pa.string()),
        position=term_indices - terms.bounds[term_rows],
        start=terms.starts[term_indices] - terms.unit_bounds[term_rows],
        end=terms.ends[term_indices] - terms.unit_bounds[term_rows],
    )
    return {
        "row": batch["row"].take(matched_rows),
        "seeds": to_list_array(pa.array(seeds.view(np.int64)), seed_counts),
        "excerpt": to_list_array(excerpts, np.bincount(term_rows)[matched_rows]),
    }


def _tile_pairs(
    pairs: pa.RecordBatch, min_match: int, min_coverage: float
) -> list[dict]:
    leaks = []
    for pair in pairs.to_pylist():
        entries: list[dict] = []
        for entry in pair["excerpt"]:
            if entries and entry["position"] > entries[-1]["position"] + 1:
                entries.append({"term": None})
            entries.append(entry)
        matches = greedy_string_tiling(
            pair["terms"], [entry["term"] for entry in entries], min_match
        )
        coverage = sum(length for *_, length in matches) / len(pair["terms"])
        if coverage >= min_coverage:
            tiles = sorted(
                (entries[j]["start"], entries[j + n - 1]["end"], i, n)
                for i, j, n in matches
            )
            leaks.append(pair | {"coverage": coverage, "tiles": tiles})
    return leaks
