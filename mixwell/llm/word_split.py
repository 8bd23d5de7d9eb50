"""Vectorised pre-tokenization of text batches for word-level vocabularies.

The split pattern depends only on character class: whitespace, letter, number or other. Piece
(pre-token) boundaries can therefore be found from class changes, without a regex match per piece.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import PreTokenizer

from mixwell.llm.arrays import sizes_to_bounds, from_byte_buffer

WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Each character of class ``_ALONE`` forms a separate piece.
_BLANK, _LETTER, _ALONE, _OTHER, _UNKNOWN = range(5)


class WordSplit:
    """Split normalised UTF-8 like ``WORD_SPLIT``, with each placeholder byte as a separate piece.

    Characters are classified once by probing ``pre_tokenizer``, so the result follows its Unicode
    tables.
    """

    def __init__(
        self, pre_tokenizer: PreTokenizer, placeholders: bytes, end: bytes
    ) -> None:
        self._pre_tokenizer = pre_tokenizer
        self._end = ord(end)
        self._byte_classes = np.full(256, _UNKNOWN, np.uint8)
        self._byte_classes[:128] = [
            self._ask(chr(code_point)) for code_point in range(128)
        ]
        self._byte_classes[list(placeholders)] = _ALONE

    def mark(self, texts: list[bytes]) -> pa.Array:
        """Remove whitespace from each text and append the ``end`` delimiter to every piece."""
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        classes = self._classes(data)
        ends_character = np.roll(data, -1) & 0xC0 != 0x80
        ends_piece = (classes != np.roll(classes, -1)) | (
            (classes == _ALONE) & ends_character
        )
        quote_idx = np.flatnonzero(data == ord("'"))
        quote_idx = quote_idx[classes[quote_idx - 1] != _OTHER]
        for suffix in _CONTRACTIONS:
            lookahead = data.take(
                quote_idx[:, None] + 1 + np.arange(len(suffix)), mode="clip"
            )
            match_idx = quote_idx[(lookahead == list(suffix)).all(axis=1)]
            ends_piece[match_idx], ends_piece[match_idx + len(suffix)] = False, True
        non_whitespace = classes != _BLANK
        output_mask = np.column_stack(
            [non_whitespace, non_whitespace & ends_piece]
        ).ravel()
        marked = np.column_stack([data, np.full_like(data, self._end)]).ravel()
        output_idx = np.flatnonzero(output_mask)
        bounds = sizes_to_bounds([len(text) + 1 for text in texts])
        return from_byte_buffer(
            marked.take(output_idx), np.searchsorted(output_idx, 2 * bounds)
        )

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = self._byte_classes.take(data)
        multibyte = np.flatnonzero(classes == _UNKNOWN)
        code_points = np.frombuffer(
            data[multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._point_classes[code_points] == _UNKNOWN]
        ):
            self._point_classes[code_point] = self._ask(chr(code_point))
        byte_lengths = 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        classes[multibyte] = np.repeat(self._point_classes[code_points], byte_lengths)
        return classes

    @cached_property
    def _point_classes(self) -> np.ndarray:
        return np.full(0x110000, _UNKNOWN, np.uint8)

    def _ask(self, character: str) -> int:
        pieces = self._pre_tokenizer.pre_tokenize_str(f"a{character}{character}a")
        return {1: _LETTER, 2: _BLANK, 3: _OTHER, 4: _ALONE}[len(pieces)]
