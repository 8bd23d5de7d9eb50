"""Tokenize a batch of texts without creating a Python object per token."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mixwell.llm.arrays import (
    sizes_to_bounds,
    from_byte_buffer,
    range_hashes,
    concat_ranges,
    to_byte_buffer,
)

# Kana and the common CJK ideographs are written without spaces, so each character is a token.
_UNSPACED_SCRIPT_RANGE = (0x3040, 0x9FFF)


class Tokens(NamedTuple):
    """Tokens for a batch of texts, stored as offsets into one array of bytes or code points."""

    units: np.ndarray
    unit_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given token."""
        return np.searchsorted(self.bounds, token_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return range_hashes(self.units, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` tokens within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def as_bytes(self) -> pa.Array:
        """Return the tokens from ``split_words`` as a binary array."""
        offsets = np.append(0, np.stack([self.starts, self.ends], axis=1))
        return from_byte_buffer(self.units, offsets).take(
            np.arange(1, len(offsets) - 1, 2)
        )

    def spell(self, token_indices: np.ndarray | slice) -> list[str]:
        """Decode the selected tokens from ``split_terms`` to strings."""
        spans = zip(
            self.starts[token_indices].tolist(), self.ends[token_indices].tolist()
        )
        return [
            self.units[start:end].tobytes().decode("utf-32-le") for start, end in spans
        ]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the bounds of each text."""
    utf32_bytes = to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), sizes_to_bounds(
        pc.utf8_length(texts).to_numpy()
    )


def apply_char_predicate(predicate: np.ufunc, char_codes: np.ndarray) -> np.ndarray:
    """Apply a predicate such as ``np.strings.isalpha`` to code points using a lookup table."""
    return predicate(
        np.arange(char_codes.max(initial=0) + 1, dtype=np.uint32).view("U1")
    ).take(char_codes)


def split_words(texts: pa.Array) -> Tokens:
    """Split texts into *words* on space and U+0009 to U+000D. Offsets are in UTF-8 bytes."""
    data, bounds = to_byte_buffer(texts)
    return _tokenize_runs(
        data, bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds
    )


def split_terms(texts: pa.Array) -> Tokens:
    """Split texts into lowercased alphanumeric *terms*. Offsets are in code points."""
    char_codes, bounds = code_points(pc.utf8_lower(texts))
    cjk_indices = np.flatnonzero(
        (char_codes >= _UNSPACED_SCRIPT_RANGE[0])
        & (char_codes <= _UNSPACED_SCRIPT_RANGE[1])
    )
    split_points = np.concatenate([bounds, cjk_indices, cjk_indices + 1])
    return _tokenize_runs(
        char_codes,
        bounds,
        apply_char_predicate(np.strings.isalnum, char_codes),
        split_points,
    )


def _tokenize_runs(
    units: np.ndarray,
    bounds: np.ndarray,
    in_token: np.ndarray,
    split_points: np.ndarray,
) -> Tokens:
    is_continuation = np.zeros(len(units) + 1, bool)
    is_continuation[1:-1] = in_token[1:] & in_token[:-1]
    is_continuation[split_points] = False
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
    return Tokens(units, bounds, starts, ends, np.searchsorted(starts, bounds))
