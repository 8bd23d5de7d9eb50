"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file and apply its merges.

Encoding operates on *marked* text: normalised UTF-8 with an ``END`` delimiter after every piece
(pre-token) produced by the file's pre-tokenizer. Merges never cross a delimiter. Any span of marked
text can be encoded independently into a sequence of *codes*: twice the token id, plus one if the
token ends a piece.
"""

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from mixwell.functions.arrow import lengths, to_list_array
from mixwell.llm.arrays import sizes_to_group_ids, to_byte_buffer, run_starts
from mixwell.llm.word_split import WORD_SPLIT, WordSplit

# Bytes that never occur in UTF-8 serve as the piece delimiter and as special token placeholders.
END = b"\xff"
_SPECIAL_BYTES = bytes([0xC0, 0xC1, *range(0xF5, 0xFF)])

# The ByteLevel pre-tokenizer's built-in split pattern.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin letters and common punctuation are already in NFC and are stable across Unicode versions.
_NON_LATIN = re.compile("[^\x00-\u017f\u2010-\u2027\u20ac]")

_NO_MERGE = np.iinfo(np.uint32).max


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next unused one after U+00FF."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else stage.get(key, [stage])


def _split_pattern(spec: dict) -> str:
    match _get_stage_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_SPLIT
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(
        "only a pattern followed by byte-level mapping is supported as a split rule"
    )


def _check_supported(spec: dict) -> None:
    model, added = spec["model"], spec["added_tokens"]
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, options)):
        raise ValueError(f"only BPE models without {', '.join(options)} are supported")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if len(added) > len(_SPECIAL_BYTES) or any(
        token[flag] for token in added for flag in flags
    ):
        raise ValueError(
            f"at most {len(_SPECIAL_BYTES)} literal added tokens are supported"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("only the ByteLevel decoder, or none, is supported")


class Vocabulary:
    """A tokenizer file's tokens, merges and preprocessing. Truncation and padding are ignored."""

    def __init__(self, path: str | Path) -> None:
        raw_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(raw_json)
        _check_supported(spec)
        tokenizer = Tokenizer.from_str(raw_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._normal_steps = _get_stage_steps(spec["normalizer"], "normalizers")
        self._pieces = regex.compile(_split_pattern(spec))
        self._word_split = None
        if self._pieces.pattern == WORD_SPLIT:
            self._word_split = WordSplit(self._pre_tokenizer, _SPECIAL_BYTES, END)
        self._decodes_to_bytes = spec["decoder"] is not None

        alphabet = _byte_alphabet()
        self._byte_of = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._stand_ins = {
            token: bytes([byte]) for token, byte in zip(special_ids, _SPECIAL_BYTES)
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_ids, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern or '(?!)'})")

        ids = spec["model"]["vocab"] | special_ids
        suffix = spec["model"]["end_of_word_suffix"] or ""
        tokens = [""] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            tokens[token_id] = token
        self._names = pa.array(tokens)
        self._spellings = pa.array(
            [
                self._stand_ins.get(tok) or self._bytes(tok.removesuffix(suffix))
                for tok in tokens
            ]
        )
        self._byte_ids = np.array(
            [[ids[c + ending] for c in alphabet] for ending in ("", suffix)]
        )
        for token, placeholder in self._stand_ins.items():
            self._byte_ids[:, ord(placeholder)] = ids[token]

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [ids[a] * len(tokens) + ids[b] for a, b in merges], dtype=np.int64
        )
        self._merged = np.array([ids[a + b] for a, b in merges], np.int64)

    def mark(self, text: str) -> bytes:
        """Normalise and pre-tokenize a text. Each special token becomes a separate piece."""
        return self.mark_all([text])[0].as_py()

    def mark_all(self, texts: list[str]) -> pa.Array:
        """Normalise and pre-tokenize a batch. Much faster than calling ``mark`` on each text."""
        if self._word_split:
            return self._word_split.mark(
                [self._by_part(text, self._normal_utf8) for text in texts]
            )
        marked = (self._by_part(text, self._mark_ordinary, END) for text in texts)
        return pa.array(marked, pa.binary())

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece or fragment as codes by repeatedly applying its lowest-rank BPE merge.

        Merging is vectorised across all pieces, so each iteration takes a few array operations.
        Ranks are recomputed only for pairs adjacent to a merge.
        """
        data, bounds = to_byte_buffer(pieces)
        is_end = data == ord(END)
        ends_piece = np.roll(is_end, -1).astype(np.intp)
        ids = self._byte_ids[ends_piece, data][~is_end].astype(np.int32)
        piece_ids = sizes_to_group_ids(np.diff(bounds))[~is_end].astype(np.int32)
        ranks = self._ranks(ids, piece_ids, np.arange(len(ids)))
        done_ids = [ids[:0]]
        done_piece_ids = [piece_ids[:0]]
        while len(ids):
            min_ranks = np.full(len(pieces), _NO_MERGE, np.uint32)
            np.minimum.at(min_ranks, piece_ids, ranks)
            min_ranks = min_ranks.take(piece_ids)
            active = min_ranks != _NO_MERGE
            done_idx = np.flatnonzero(~active)
            done_ids.append(ids.take(done_idx))
            done_piece_ids.append(piece_ids.take(done_idx))
            idx = np.flatnonzero(active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaaa", so merge only every other pair.
            run_start = np.maximum.accumulate(
                np.where(np.diff(idx, prepend=-2) > 1, idx, 0)
            )
            idx = idx[(idx - run_start) & 1 == 0]
            ids[idx] = self._merged[ranks[idx]]
            active[idx + 1] = False
            is_stale = np.zeros(len(ids), bool)
            is_stale[idx] = is_stale[idx - 1] = True
            pending = np.flatnonzero(active)
            ids = ids.take(pending)
            piece_ids = piece_ids.take(pending)
            ranks = ranks.take(pending)
            stale_idx = np.flatnonzero(is_stale.take(pending))
            ranks[stale_idx] = self._ranks(ids, piece_ids, stale_idx)
        piece_ids = np.concatenate(done_piece_ids)
        codes = 2 * np.concatenate(done_ids)[np.argsort(piece_ids, kind="stable")]
        sizes = np.bincount(piece_ids, minlength=len(pieces))
        codes[np.cumsum(sizes) - 1] += is_end[bounds[1:] - 1]
        return to_list_array(pa.array(codes, pa.int32()), sizes)

    def spell(self, codes: pa.Array) -> pa.Array:
        """Convert each list of codes back to marked text."""
        flat_codes = codes.flatten().to_numpy()
        delimiters = pa.array([b"", END]).take(flat_codes & 1)
        tokens = pc.binary_join_element_wise(
            self._spellings.take(flat_codes >> 1), delimiters, b""
        )
        return pc.binary_join(to_list_array(tokens, lengths(codes)), b"")

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each id list to text. Null lists count as empty; null and unknown ids are skipped.

        If the file defines no decoder, the token strings are joined with spaces.
        """
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        sizes = lengths(token_ids)
        valid = (ids >= 0) & (ids < len(self._names))
        if not valid.all():
            ids = ids[valid]
            sizes = np.bincount(sizes_to_group_ids(sizes)[valid], minlength=len(sizes))
        if not self._decodes_to_bytes:
            return pc.binary_join(to_list_array(self._names.take(ids), sizes), " ")
        texts = pc.binary_join(to_list_array(self._spellings.take(ids), sizes), b"")
        for token, placeholder in self._stand_ins.items():
            texts = pc.replace_substring(texts, placeholder, token.encode())
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _bytes(self, token: str) -> bytes:
        return token.translate(self._byte_of).encode("latin-1")

    def _ranks(
        self, ids: np.ndarray, piece_ids: np.ndarray, i: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each token at indices ``i`` with the next token in its piece."""
        pair_keys = ids.take(i).astype(np.int64) * len(self._names) + ids.take(
            i + 1, mode="clip"
        )
        ranks = self._pairs.get_indexer(pair_keys).astype(np.uint32)
        is_last = (piece_ids.take(i) != piece_ids.take(i + 1, mode="clip")) | (
            i == len(ids) - 1
        )
        ranks[is_last] = _NO_MERGE
        return ranks

    def _by_part(
        self, text: str, encode_fn: Callable[[str], bytes], suffix: bytes = b""
    ) -> bytes:
        """Replace each special token with its placeholder plus ``suffix``, and encode the rest."""
        return b"".join(
            self._stand_ins[part] + suffix if index % 2 else encode_fn(part)
            for index, part in enumerate(self._specials.split(text))
        )

    def _normal_utf8(self, text: str) -> bytes:
        normalised = self._normalise_latin(text)
        return (self._normalise(text) if normalised is None else normalised).encode()

    def _mark_ordinary(self, text: str) -> bytes:
        if (normalised := self._normalise_latin(text)) is not None:
            pieces = map(str.encode, self._pieces.findall(normalised))
        else:
            normalised = self._normalise(text)
            pieces = (
                self._bytes(p)
                for p, _ in self._pre_tokenizer.pre_tokenize_str(normalised)
            )
        return END.join([*pieces, b""])

    def _normalise(self, text: str) -> str:
        return self._normalizer.normalize_str(text) if self._normalizer else text

    def _normalise_latin(self, text: str) -> str | None:
        """Normalise Latin text using a fast path, several times faster than ``tokenizers``.

        Return None if an exact result requires the library's Unicode tables.
        """
        if not text.isascii() and _NON_LATIN.search(text):
            return None
        for step in self._normal_steps:
            match step:
                case {"type": "NFC"}:
                    pass
                case {"type": "Lowercase"}:
                    text = text.lower()
                case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                    # WordSplit drops all whitespace, so it does not need runs collapsed first.
                    if not self._word_split:
                        text = regex.sub(r"[^\S ]\s*| \s+", " ", text)
                case _:
                    return None
        return text
