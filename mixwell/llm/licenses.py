"""Detect licence notices using MinHash LSH, then verify candidates by exact shingle containment.

Notices range from three words to whole paragraphs, so each text is scanned at several *levels*. At
level l it is split into blocks of 2^l shingles, and a three-block window starts at every block.
Each notice is indexed at the lowest level where any passage of its length fits in one window.

A window of w shingles that contains c of a notice's s shingles has a Jaccard similarity of at least
``J = c / (w + s - c)``. A band of two MinHashes then collides with probability at least J². Each
level uses enough bands to keep the false negative probability below ``miss_probability``.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from mixwell.functions.draws import splitmix64_mix
from mixwell.llm.arrays import sizes_to_bounds, range_hashes, concat_ranges
from mixwell.llm.columns import make_arrow_udf, sanitize_utf8
from mixwell.llm.license_notices import COMMON_NOTICES, Notice
from mixwell.llm.tokens import split_terms

# The index is serialized with the tasks, so the total length of the notices is capped.
MAX_NOTICE_CHARACTERS = 5_000_000

_BLOCKS_PER_WINDOW = 3
_PREFILTER_SIZE = 2**19
_SIGNATURE_VALUES = 2**21


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] = COMMON_NOTICES,
    shingle_terms: int = 2,
    min_containment: float = 0.8,
    miss_probability: float = 1e-3,
) -> DataFrame:
    """Return ``doc_id``, the sorted distinct ``licenses`` and their ``matches`` for every row.

    Each match has the ``license``, its ``start`` and ``end`` code point offsets, and the
    ``containment``: the fraction of the notice's shingles found in the window. Matching ignores
    case and punctuation. Overlapping matches are ranked by matched minus missing shingles, with
    ties broken by shortest span, earliest start and licence name. Null and empty texts have no
    matches. Duplicate rows and null ids are preserved. Requires no shuffle.
    """
    index = NoticeIndex(notices, shingle_terms, min_containment, miss_probability)
    return_type = (
        "array<struct<license: string, start: int, end: int, containment: double>>"
    )
    matches = make_arrow_udf(index.scan, return_type)(sanitize_utf8())
    matches_df = documents.select("doc_id", matches.alias("matches"))
    license_names = array_sort(array_distinct("matches.license"))
    return matches_df.select("doc_id", license_names.alias("licenses"), "matches")


class _BlockLevel(NamedTuple):
    """A batch's block layout at one level: shingle offsets and indices for merging signatures."""

    starts: np.ndarray
    window_ends: np.ndarray
    neighbours: list[np.ndarray]
    halves: list[np.ndarray]


class NoticeIndex:
    """MinHash LSH index that stores the band keys and shingle sets of licence notices."""

    def __init__(
        self,
        notices: Sequence[Notice],
        width: int,
        min_containment: float,
        miss_probability: float,
    ) -> None:
        if sum(len(notice.text) for notice in notices) > MAX_NOTICE_CHARACTERS:
            raise ValueError(
                f"notices may hold at most {MAX_NOTICE_CHARACTERS} characters"
            )
        if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "min_containment and miss_probability must lie between 0 and 1"
            )
        self._width = width
        self._min_containment = min_containment
        self._names = [notice.license for notice in notices]
        self._shingles: list[set[tuple]] = []
        self.bands: dict[int, int] = {}
        levels_and_hashes = []
        for notice in notices:
            terms = split_terms(pa.array([notice.text]))
            starts = terms.window_starts(width)
            if not len(starts):
                raise ValueError(
                    f"a notice of {notice.license} has fewer than {width} terms"
                )
            self._shingles.append(set(self._shingled(terms.spell(slice(None)))))
            n_shingles = len(self._shingles[-1])
            level = max(0, len(starts) // 2 - 1).bit_length()
            min_overlap = math.ceil(min_containment * n_shingles - 1e-9)
            min_jaccard = min_overlap / (
                (_BLOCKS_PER_WINDOW << level) + n_shingles - min_overlap
            )
            n_bands = math.ceil(
                math.log(miss_probability, max(1 - min_jaccard**2, 1e-9))
            )
            self.bands[level] = max(self.bands.get(level, 0), n_bands)
            levels_and_hashes.append(
                (level, range_hashes(terms.hashes(), starts, starts + width))
            )

        n_permutations = 2 * max(self.bands.values(), default=0)
        self._multipliers = (
            splitmix64_mix(np.arange(1, n_permutations + 1)).astype(np.uint32) | 1
        )
        self._sieves = {level: np.zeros(_PREFILTER_SIZE, bool) for level in self.bands}
        self._notices_by_key: dict[tuple[int, int], list[int]] = defaultdict(list)
        for notice, (level, hashes) in enumerate(levels_and_hashes):
            multipliers = self._multipliers[: 2 * self.bands[level]]
            permuted = hashes.astype(np.uint32)[:, None] * multipliers
            signature = permuted.min(axis=0, keepdims=True)
            self._sieves[level][_prefilter_slots(signature)] = True
            for key in signature.view(np.uint64).ravel().tolist():
                self._notices_by_key[level, key].append(notice)

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the licence matches in each text, sorted by start offset."""
        terms = split_terms(texts)
        starts = terms.window_starts(self._width)
        hashes = range_hashes(terms.hashes(), starts, starts + self._width).astype(
            np.uint32
        )
        candidates = defaultdict(set)
        shingle_counts = np.maximum(terms.counts - self._width + 1, 0)
        for window, notice_ids in self._collisions(hashes, shingle_counts):
            candidates[window].update(notice_ids)
        verified = [[] for _ in range(len(texts))]
        for (low, high), notice_ids in candidates.items():
            first_term = starts[low]
            window = self._shingled(
                terms.spell(slice(first_term, starts[high - 1] + self._width))
            )
            for notice_id in notice_ids:
                expected = self._shingles[notice_id]
                n_matched = len(expected.intersection(window))
                if n_matched / len(expected) >= self._min_containment:
                    hits = [
                        first_term + i
                        for i, shingle in enumerate(window)
                        if shingle in expected
                    ]
                    text_idx = terms.text_of(first_term)
                    start = int(terms.starts[hits[0]] - terms.unit_bounds[text_idx])
                    end = int(
                        terms.ends[hits[-1] + self._width - 1]
                        - terms.unit_bounds[text_idx]
                    )
                    match = (
                        self._names[notice_id],
                        start,
                        end,
                        n_matched / len(expected),
                    )
                    verified[text_idx].append(
                        (len(expected) - 2 * n_matched, end - start, start, match)
                    )
        return [
            _drop_overlapping_matches([entry[-1] for entry in sorted(entries)])
            for entries in verified
        ]

    def _shingled(self, terms: list[str]) -> list[tuple]:
        return list(zip(*(terms[i:] for i in range(self._width))))

    def _collisions(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[tuple, list]]:
        """Yield candidate windows, as shingle ranges, with the notice ids that share a band key.

        A block's signature is the element-wise minimum of the signatures of its halves, so
        computing all levels costs little more than computing the lowest.
        """
        levels = [
            _build_level(counts, level_idx)
            for level_idx in range(max(self.bands, default=-1) + 1)
        ]
        chunk_size = max(1, _SIGNATURE_VALUES // (2 * len(hashes) + 1))
        for band in range(0, len(self._multipliers) // 2, chunk_size):
            block_sigs = (
                hashes[:, None] * self._multipliers[2 * band : 2 * (band + chunk_size)]
            )
            for level_idx, level in enumerate(levels):
                if (remaining_bands := self.bands.get(level_idx, 0) - band) > 0:
                    level_sigs = block_sigs[:, : 2 * remaining_bands]
                    window_sigs = np.minimum(
                        level_sigs, _merge_signatures(level_sigs, level.neighbours)
                    )
                    hits = np.flatnonzero(
                        self._sieves[level_idx].take(_prefilter_slots(window_sigs))
                    )
                    band_keys = window_sigs.view(np.uint64)
                    window_indices = (hits // band_keys.shape[1]).tolist()
                    for idx, key in zip(window_indices, band_keys.take(hits).tolist()):
                        if notice_ids := self._notices_by_key.get((level_idx, key)):
                            yield (
                                level.starts[idx],
                                level.window_ends[idx],
                            ), notice_ids
                block_sigs = _merge_signatures(block_sigs, level.halves)


def _build_level(shingle_counts: np.ndarray, level: int) -> _BlockLevel:
    n_blocks = -(-shingle_counts >> level)
    local_indices = concat_ranges(np.zeros_like(n_blocks), n_blocks)
    block_ids = np.arange(len(local_indices))
    last_ids = np.repeat(np.cumsum(n_blocks) - 1, n_blocks)
    text_bounds = sizes_to_bounds(shingle_counts)
    starts = np.repeat(text_bounds[:-1], n_blocks) + (local_indices << level)
    ends = np.minimum(
        starts + (_BLOCKS_PER_WINDOW << level), np.repeat(text_bounds[1:], n_blocks)
    )
    neighbours = [
        np.minimum(block_ids + offset, last_ids)
        for offset in range(1, _BLOCKS_PER_WINDOW)
    ]
    is_even = local_indices % 2 == 0
    return _BlockLevel(
        starts, ends, neighbours, [block_ids[is_even], neighbours[0][is_even]]
    )


def _merge_signatures(
    signatures: np.ndarray, index_pair: list[np.ndarray]
) -> np.ndarray:
    first, second = (signatures.take(rows, axis=0) for rows in index_pair)
    return np.minimum(first, second, out=first)


def _prefilter_slots(signatures: np.ndarray) -> np.ndarray:
    values = signatures.ravel()
    return (values[::2] + values[1::2] * np.uint32(2)) & (_PREFILTER_SIZE - 1)


def _drop_overlapping_matches(ranked_matches: list[tuple]) -> list[tuple]:
    covered = np.zeros(max((end for _, _, end, _ in ranked_matches), default=0), bool)
    selected = []
    for match in ranked_matches:
        if not covered[match[1] : match[2]].any():
            covered[match[1] : match[2]] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match[1])
