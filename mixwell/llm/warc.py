"""Build linked metadata (WAT) and plain-text (WET) records from WARC responses.

Each derived record references its source response in ``WARC-Refers-To`` and has a deterministic id
computed from that response, so a retried task writes identical bytes.
"""

import codecs
import json
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mixwell.llm.columns import map_batches
from mixwell.llm.html_text import Page, parse_html
from mixwell.llm.warc_records import (
    MAX_RECORD_BYTES,
    MalformedRecordError,
    Message,
    digest_matches,
    compute_digest,
    format_record,
    parse_record,
    read_warc,
    write_warc,
)
from mixwell.sources.tables import overwrite_table
from mixwell.workspace import pin, release

DERIVATIVE_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, block_digest string, "
    "source_payload_digest string, digests_match boolean, problem string, record binary"
)

_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_CHUNK_SIZE = re.compile(rb"\r?\n?([0-9a-fA-F]{1,15})[^\n]*\n")

# HTML must declare its encoding within this many bytes.
_DECLARATION_BYTES = 1024


def build_derivative_records(records_df: DataFrame) -> DataFrame:
    """Build a ``metadata`` row per response in ``record``, plus a ``conversion`` row if it is text.

    The metadata JSON contains all of the response's WARC and HTTP headers in order, including
    digests, along with the page title, meta tags and links. The conversion record contains the
    extracted UTF-8 text, which may be empty. ``digests_match`` indicates whether the response's
    declared digests match its content, and is null if it declares none.

    Other record types are skipped. A response with unreadable content produces only a metadata row
    with ``problem`` set; a null or malformed record produces a row with only ``problem`` set.
    Duplicate records produce duplicate rows. Other columns are ignored. No shuffle is required.
    """

    def process_batch(batch: pa.RecordBatch) -> list[dict]:
        raw_records = batch["record"].fill_null(b"").to_pylist()
        return [row for record in raw_records for row in _derive_from_response(record)]

    return map_batches(records_df.select("record"), process_batch, DERIVATIVE_SCHEMA)


def build_derivatives(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Convert a directory of WARC files into new ``wat`` and ``wet`` directories under ``output``.

    Return the ``problems`` table of unreadable records and digest mismatches, which is also
    written under ``output``.
    """
    df = pin(build_derivative_records(read_warc(spark, archive)))
    for warc_type, subdir in (("metadata", "wat"), ("conversion", "wet")):
        write_warc(df.filter(col("warc_type") == warc_type), f"{output}/{subdir}")
    invalid_df = df.filter(
        "problem IS NOT NULL OR NOT digests_match AND warc_type = 'metadata'"
    )
    problems_df = overwrite_table(invalid_df.drop("record"), output, "problems")
    release(df)
    return problems_df


def _derive_from_response(record: bytes) -> list[dict]:
    try:
        response = parse_record(record)
    except MalformedRecordError as error:
        return [{"problem": str(error)}]
    headers = response.by_name()
    if headers.get("warc-type", "").lower() != "response":
        return []
    envelope: dict = {
        "Format": response.first_line,
        "WARC-Header-Metadata": response.fields,
    }
    digest_checks = [digest_matches(headers.get("warc-block-digest"), response.body)]
    payload_digest = headers.get("warc-payload-digest")
    page = None
    error_message = None
    try:
        http = Message.parse(response.body, b"HTTP/")
        http_metadata = {"Status-Line": http.first_line, "Headers": http.fields}
        envelope["HTTP-Response-Metadata"] = http_metadata
        http_headers = http.by_name()
        is_chunked = "chunked" in http_headers.get("transfer-encoding", "").lower()
        payload = _decode_chunked_body(http.body) if is_chunked else http.body
        # Crawlers differ on whether the payload digest includes chunk framing, so accept either.
        digest_checks.append(
            digest_matches(payload_digest, payload)
            or digest_matches(payload_digest, http.body)
        )
        payload_digest = payload_digest or compute_digest(payload)
        page = _parse_page(payload, http_headers)
    except MalformedRecordError as error:
        error_message = str(error)
    if page:
        envelope["HTML-Metadata"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }
    base_row = {
        "refers_to": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "source_payload_digest": payload_digest,
        "digests_match": min(
            (check for check in digest_checks if check is not None), default=None
        ),
        "problem": error_message,
    }
    envelope |= {
        "Payload-Digest": payload_digest,
        "Digests-Match": base_row["digests_match"],
    }
    blocks = {
        "metadata": ("application/json", json.dumps({"Envelope": envelope}).encode())
    }
    if page:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            page.text.encode(errors="replace"),
        )
    src_id = base_row["refers_to"] or compute_digest(record)
    ids = {
        kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{src_id}#{kind}').urn}>"
        for kind in blocks
    }
    return [
        base_row | _build_linked_record(kind, ids, headers, *blocks[kind])
        for kind in blocks
    ]


def _build_linked_record(
    kind: str,
    ids: dict[str, str],
    source_headers: dict[str, str],
    content_type: str,
    block: bytes,
) -> dict:
    digest = compute_digest(block)
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": ids[kind],
        "WARC-Date": source_headers.get("warc-date"),
        "WARC-Target-URI": source_headers.get("warc-target-uri"),
        "WARC-Refers-To": source_headers.get("warc-record-id"),
        "WARC-Concurrent-To": ids.get("conversion") if kind == "metadata" else None,
        "WARC-Truncated": (
            source_headers.get("warc-truncated") if kind == "conversion" else None
        ),
        "WARC-Block-Digest": digest,
        "Content-Type": content_type,
    }
    record = format_record(fields, block)
    return {
        "warc_type": kind,
        "record_id": ids[kind],
        "block_digest": digest,
        "record": record,
    }


def _parse_page(payload: bytes, headers: dict[str, str]) -> Page | None:
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    text = _decode_text(
        _decompress_payload(payload, headers.get("content-encoding", "")), content_type
    )
    return Page(text, None, [], []) if media_type == "text/plain" else parse_html(text)


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while chunk_header := _CHUNK_SIZE.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : offset])
    raise MalformedRecordError("broken chunked encoding")


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding.lower() in ("", "identity"):
        return payload
    if encoding.lower() in ("gzip", "x-gzip", "deflate"):
        # Try a gzip or zlib header first, then fall back to the raw deflate that some servers send.
        for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            try:
                content = zlib.decompressobj(window_bits).decompress(
                    payload, MAX_RECORD_BYTES + 1
                )
            except zlib.error:
                continue
            if len(content) <= MAX_RECORD_BYTES:
                return content
    raise MalformedRecordError(f"unreadable content encoding {encoding}")


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode using the BOM, HTTP charset or in-page charset, in that order, defaulting to UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    if not content.startswith(codecs.BOM_UTF8):
        for declaration in (
            content_type,
            content[:_DECLARATION_BYTES].decode("latin-1"),
        ):
            if charset_match := _CHARSET.search(declaration):
                try:
                    return content.decode(charset_match[1], "replace")
                except (LookupError, UnicodeError):
                    continue
    return content.decode("utf-8-sig", "replace")
