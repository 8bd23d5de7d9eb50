"""Parse, read and write WARC (ISO 28500) data, using one binary ``record`` per DataFrame row."""

import base64
import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from mixwell.llm.columns import STEP_BYTES

BLANK_LINE = b"\r\n\r\n"

# Records whose declared or decompressed size exceeds this limit are treated as malformed.
MAX_RECORD_BYTES = 2**28

_RECORD_PREFIX = b"WARC/1."
_RECORD_DELIMITER = BLANK_LINE + _RECORD_PREFIX


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its embedded message cannot be parsed."""


class Message(NamedTuple):
    """A WARC record or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes, prefix: bytes) -> "Message":
        """Parse a message starting with ``prefix``. Bare LFs and folded headers are accepted."""
        if not data.startswith(prefix):
            raise MalformedRecordError(f"no {prefix.decode()} line")
        newline = b"\r\n" if data[: data.find(b"\n")].endswith(b"\r") else b"\n"
        header, separator, body = data.partition(2 * newline)
        if not separator:
            raise MalformedRecordError("the header does not end")
        first_line, *lines = header.decode(errors="replace").split("\n")
        fields: list[tuple[str, str]] = []
        for line in lines:
            if fields and line.startswith((" ", "\t")):
                fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
            else:
                name, _, value = line.partition(":")
                fields.append((name.strip(), value.strip()))
        return cls(first_line.strip(), fields, body)

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(record: bytes) -> Message:
    """Parse a WARC record into a ``Message`` whose body is the content block."""
    message = Message.parse(record, _RECORD_PREFIX)
    if len(message.body) < (length := _block_length(message)):
        raise MalformedRecordError("the block is cut short")
    return message._replace(body=message.body[:length])


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields set to None and adding ``Content-Length``."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}"
    return BLANK_LINE.join([header.encode(), block, b""])


def compute_digest(data: bytes) -> str:
    """Return a digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{_base32(hashlib.sha1(data).digest())}"


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a hex or base32 digest. Return None if it is absent or unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == _base32(digest).lower().rstrip(
        "="
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Stream uncompressed or gzipped WARC files into rows of ``file`` path and ``record`` bytes.

    Malformed records pass through unchanged, and reading resumes at the next record. Uncompressed
    files are split across tasks; if a split boundary falls inside a nested WARC file, the enclosing
    record is treated as malformed and the rest of its content is read as separate records.
    """
    fragments_df = spark.read.text(path, lineSep=_RECORD_DELIMITER.decode()).select(
        col("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("record"),
    )
    return fragments_df.mapInArrow(_reassemble_batches, "file string, record binary")


def write_warc(records_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null records to a new directory, with one WARC file per partition."""
    trimmed = expr(f"substring(record, 1, length(record) - {len(BLANK_LINE)})").cast(
        "string"
    )
    writer = records_df.filter(isnotnull("record")).select(trimmed).write
    writer.option("zlib.compress.level", "BEST_SPEED").text(
        path, compression, BLANK_LINE.decode()
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _block_length(message: Message) -> int:
    length = message.by_name().get("content-length", "")
    if not (
        length.isdecimal() and len(length) < 20 and int(length) <= MAX_RECORD_BYTES
    ):
        raise MalformedRecordError("no usable Content-Length")
    return int(length)


def _reassemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (file, fragment.as_py())
        for batch in batches
        for file, fragment in zip(batch["file"].to_pylist(), batch["record"])
    )
    buffer, buffered_bytes = [], 0
    for file, file_rows in groupby(rows, itemgetter(0)):
        for record in _reassemble_records(map(itemgetter(1), file_rows)):
            buffer.append({"file": file, "record": record})
            if (buffered_bytes := buffered_bytes + len(record)) > STEP_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _reassemble_records(fragments: Iterable[bytes]) -> Iterator[bytes]:
    """Rejoin fragments split inside a content block if they add up to its ``Content-Length``."""
    fragments, lookahead = iter(fragments), deque()

    def read_fragment() -> bytes | None:
        return lookahead.popleft() if lookahead else next(fragments, None)

    while (fragment := read_fragment()) is not None:
        record = (
            fragment
            if fragment.startswith(_RECORD_PREFIX)
            else _RECORD_PREFIX + fragment
        )
        try:
            message = Message.parse(record, _RECORD_PREFIX)
            missing = _block_length(message) - len(message.body)
        except MalformedRecordError:
            missing = 0
        consumed = []
        while missing > 0 and (next_fragment := read_fragment()) is not None:
            consumed.append(next_fragment)
            missing -= len(_RECORD_DELIMITER) + len(next_fragment)
        # Only the last fragment of a file retains its trailing blank line.
        if missing in (0, -len(BLANK_LINE)):
            yield _RECORD_DELIMITER.join([record, *consumed]) + BLANK_LINE[-missing:]
        else:
            lookahead.extendleft(reversed(consumed))
            # Some writers emit too few trailing newlines, leaving the next record in this fragment.
            if (
                not consumed
                and missing < 0
                and (start := record.find(_RECORD_PREFIX, missing)) > 0
            ):
                lookahead.appendleft(record[start:])
                record = record[:missing] + BLANK_LINE
            yield record
