"""All archives in these tests, including the corrupt ones, are synthetic."""

import gzip
import json
import zlib

import pytest

from mixwell.llm import warc
from mixwell.llm.html_text import parse_html
from mixwell.llm.warc_records import (
    compute_digest,
    format_record,
    parse_record,
    read_warc,
    write_warc,
)
from tests.helpers import collect_records
from tests.llm.corpus import table, with_conflicting_columns

HTML = (
    "<!DOCTYPE html><title>Caf&eacute;</title><meta name=robots content='all'>"
    '<script>var t="</p>"</script><!-- <p>hidden --><p>One <b>t</b>wo\n 1 < 2<br>'
    '<A title="a>b" HREF="/x?a=1&amp;b=2">déjà</a><p>open'
)
TEXT = "Café\nOne two 1 < 2\ndéjà\nopen"


def response(name: str, payload: bytes, *headers: str, **fields: str) -> bytes:
    lines = ["HTTP/1.1 200 OK", *(headers or ["Content-Type: text/html"]), "", ""]
    block = "\r\n".join(lines).encode() + payload
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2025-03-01T12:00:00Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": compute_digest(block),
        "WARC-Payload-Digest": compute_digest(payload),
    }
    return format_record(default_fields | fields, block)


def collect_derived_records(spark, *records: bytes | None) -> list[dict]:
    archive_df = with_conflicting_columns(
        table(spark, zip(records), "record binary", parts=1)
    )
    return collect_records(warc.build_derivative_records(archive_df))


def test_derivatives_reference_source_and_preserve_headers_and_digests(spark):
    headers = [
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2;",
        "\tsecure",
    ]
    source = response("page", HTML.encode(), *headers)
    rows = collect_derived_records(spark, source, source)
    assert rows[:2] == rows[2:]
    metadata, conversion = (parse_record(row["record"]) for row in rows[:2])
    for derived in (metadata, conversion):
        fields = derived.by_name()
        assert fields["warc-refers-to"] == "<urn:test:page>"
        assert fields["warc-target-uri"] == "https://example.org/page"
        assert fields["warc-date"] == "2025-03-01T12:00:00Z"
        assert fields["warc-block-digest"] == compute_digest(derived.body)
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == conversion.by_name()["warc-record-id"]
    )
    assert conversion.body.decode() == TEXT
    envelope = json.loads(metadata.body)["Envelope"]
    assert (
        list(map(tuple, envelope["WARC-Header-Metadata"]))
        == parse_record(source).fields
    )
    cookies = [["Set-Cookie", "a=1"], ["Set-Cookie", "b=2; secure"]]
    assert envelope["HTTP-Response-Metadata"]["Headers"][1:] == cookies
    assert envelope["Payload-Digest"] == compute_digest(HTML.encode())
    assert envelope["Digests-Match"] is True
    assert envelope["HTML-Metadata"] == {
        "Title": "Café",
        "Metas": [{"name": "robots", "content": "all"}],
        "Links": [{"path": "A@/href", "url": "/x?a=1&b=2", "text": "déjà"}],
    }


def test_decodes_transfer_content_and_character_encodings(spark):
    compressed = gzip.compress(HTML.encode())
    content_type = "Content-Type: text/html"
    chunks = (compressed[:9], compressed[9:], b"")
    chunked = b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
    rows = collect_derived_records(
        spark,
        response(
            "a",
            chunked,
            content_type,
            "Transfer-Encoding: chunked",
            "Content-Encoding: gzip",
        ),
        response(
            "b",
            zlib.compress(HTML.encode(), wbits=-15),
            content_type,
            "Content-Encoding: deflate",
        ),
        response("c", HTML.encode("latin-1"), f"{content_type}; charset=ISO-8859-1"),
        response(
            "d",
            f"<meta charset=cp1252>{HTML}".encode("cp1252"),
            f"{content_type}; charset=nonsense",
        ),
        response("e", HTML.encode("utf-16")),
    )
    assert [parse_record(row["record"]).body.decode() for row in rows[1::2]] == [
        TEXT
    ] * 5


def test_handles_malformed_and_edge_case_records(spark):
    rows = collect_derived_records(
        spark,
        None,
        response("cut", b"x" * 99)[:-50],
        format_record({"WARC-Type": "request"}, b"GET / HTTP/1.1\r\n\r\n"),
        format_record({"WARC-Type": "response"}, b"not HTTP"),
        response(
            "image",
            b"\x89PNG",
            "Content-Type: image/png",
            **{"WARC-Block-Digest": "sha1:A"},
        ),
        response("packed", b"?", "Content-Type: text/html", "Content-Encoding: br"),
        response("empty", b""),
    )
    assert [
        (row["warc_type"], row["digests_match"], row["problem"]) for row in rows
    ] == [
        (None, None, "no WARC/1. line"),
        (None, None, "the block is cut short"),
        ("metadata", None, "no HTTP/ line"),
        ("metadata", False, None),
        ("metadata", True, "unreadable content encoding br"),
        ("metadata", True, None),
        ("conversion", True, None),
    ]
    assert collect_derived_records(spark) == []


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<a b='", "<!--", "<script>", "&#1", "<p>word "]
)
def test_parses_very_long_and_malformed_html(unit):
    assert parse_html(f"start {unit * 200_000}").text.startswith("start")


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_warc_files_round_trip(spark, tmp_path, compression):
    nested = response(
        "nested", response("inner", b"x") * 3, "Content-Type: application/warc"
    )
    records = [
        nested,
        response("bytes", bytes(range(256)) * 9000),
        response("empty", b""),
        nested,
    ]
    archive_df = table(spark, zip([*records, None]), "record binary", parts=1)
    write_warc(archive_df, f"{tmp_path}/a", compression)
    (part_file,) = tmp_path.glob("a/part-*")
    decompress = gzip.decompress if compression == "gzip" else bytes
    assert decompress(part_file.read_bytes()) == b"".join(records)
    assert [
        row["record"] for row in collect_records(read_warc(spark, f"{tmp_path}/a"))
    ] == records


def test_builds_wat_and_wet_archives_from_crawl_with_corrupt_record(spark, tmp_path):
    truncated = response("b", b"x" * 5000).replace(b"x" * 5000, b"x")
    unterminated = response("a", HTML.encode()).removesuffix(b"\r\n")
    crawl = [unterminated, truncated, response("c", b"<p>last")]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, crawl)))
    errors_df = warc.build_derivatives(
        spark, f"{tmp_path}/crawl.warc.gz", f"{tmp_path}/out"
    )
    assert [row.problem for row in errors_df.collect()] == ["the block is cut short"]
    wat, wet = (
        collect_records(read_warc(spark, f"{tmp_path}/out/{name}"))
        for name in ("wat", "wet")
    )
    assert [parse_record(row["record"]).body.decode() for row in wet] == [TEXT, "last"]
    assert len(wat) == 2
