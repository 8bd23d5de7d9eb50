import random

import pyarrow as pa
import pytest

from mixwell.llm.license_notices import COMMON_NOTICES, Notice
from mixwell.llm.licenses import NoticeIndex, scan_licenses
from tests.helpers import get_physical_plan, collect_records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose, words


def test_each_notice_matches_only_its_own_license(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            f"{prose(rng, rng.randint(0, 300), 'fr')}\n{notice.text.upper()}\n{prose(rng, i)}",
        )
        for i, notice in enumerate(COMMON_NOTICES)
    ]
    records = collect_records(scan_licenses(documents(spark, rows + EDGE_CASE_ROWS)))
    expected = [(i, [notice.license]) for i, notice in enumerate(COMMON_NOTICES)]
    expected += [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    assert sort_rows((row["doc_id"], row["licenses"]) for row in records) == sort_rows(
        expected
    )
    for row in filter(lambda row: row["matches"], records):
        ((_, start, end, containment),) = (match.values() for match in row["matches"])
        notice = COMMON_NOTICES[row["doc_id"]].text.upper().rstrip(".")
        assert (rows[row["doc_id"]][1][start:end], containment) == (notice, 1.0)


def test_finds_all_notices_in_long_text_without_shuffle(spark):
    filler = prose(random.Random(2), 150_000)
    text = f"All rights reserved. {filler} all rights, reserved {filler} Licensed under CC BY 4.0"
    result_df = scan_licenses(
        spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    )
    reserved = "LicenseRef-All-Rights-Reserved"
    assert [match.license for match in result_df.first().matches] == [
        reserved,
        reserved,
        "CC-BY-4.0",
    ]
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("length", [11, 19, 35, 120])
def test_lsh_retrieval_matches_exact_containment(length):
    rng = random.Random(length)
    notice = [f"w{i}" for i in range(length)]
    notice_shingles = set(zip(notice, notice[1:]))
    texts, expected = [], []
    for _ in range(400):
        edited = [word if rng.random() > 0.1 else "other" for word in notice]
        texts.append(
            " ".join(words(rng, rng.randint(0, 200)) + edited + words(rng, 200))
        )
        expected.append(
            len(notice_shingles & set(zip(edited, edited[1:]))) / len(notice_shingles)
            >= 0.8
        )
    index = NoticeIndex([Notice("made-up", " ".join(notice))], 2, 0.8, 1e-3)
    matches = index.scan(pa.array(texts))
    assert 100 < sum(expected) < 350
    assert list(map(bool, matches)) == expected
    assert [index.scan(pa.array([text]))[0] for text in texts[:40]] == matches[:40]


def test_notice_does_not_match_across_document_boundary():
    index = NoticeIndex(COMMON_NOTICES, 2, 0.8, 1e-3)
    assert index.scan(pa.array(["Released under the", "the MIT License", ""])) == [
        [],
        [],
        [],
    ]


def test_empty_table_and_no_notices(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, [(1, "All rights reserved")]), [])
        .first()
        .licenses
        == []
    )
