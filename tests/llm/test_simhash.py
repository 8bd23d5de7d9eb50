import random
import string

import numpy as np
import pytest
import xxhash

from mixwell.llm import simhash
from mixwell.llm.components import find_component_roots
from tests.helpers import list_checkpoints
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    sort_rows,
    table,
    collect_sorted_tuples,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    tokens = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for a, b in edges:
        if roots[a] != roots[b]:
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def reference_duplicate_clusters(fingerprints, max_distance=4) -> dict[int, int]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [" ".join(words(rng, 70_000))]
    for _ in range(12):
        tokens = words(rng, rng.choice([2, 4, 5, 300, 600]))
        for _ in range(8):
            texts += [" ".join(tokens), "\n ".join(tokens).upper()]
            tokens[rng.randrange(len(tokens))] = "edited"
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, texts[3]),
        (None, "only null ids have this text"),
    ]


def test_groups_match_all_pairs_reference(spark, rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_duplicate_clusters(
        {fingerprint for _, fingerprint in fingerprints}
    )
    assert len(set(roots.values())) < len(roots) - 10

    def get_min_doc_id(fingerprint):
        return min(
            (
                i
                for i, other in fingerprints
                if roots[other] == roots[fingerprint] and i is not None
            ),
            default=None,
        )

    expected = sort_rows(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    )
    assert (
        collect_sorted_tuples(simhash.near_duplicate_groups(documents(spark, rows)))
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark, rows, without_broadcasts):
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    fingerprints = {text: reference_fingerprint(text) for _, text in rows}
    roots = reference_duplicate_clusters(set(fingerprints.values()))
    min_id_by_root = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        min_id_by_root.setdefault(roots[fingerprints[text]], doc_id)
    actual = (
        (roots[fingerprints[text]], doc_id)
        for doc_id, text, *_ in collect_sorted_tuples(deduplicated_df)
    )
    assert sort_rows(actual) == sort_rows(min_id_by_root.items())


@pytest.mark.parametrize(("distance", "key_blocks"), [(4, 1), (3, 2)])
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, distance, key_blocks
):
    monkeypatch.setattr(simhash, "SLICE_FINGERPRINTS", 25)
    rng = np.random.default_rng(2)
    fingerprints = {
        -1 - sum(1 << int(bit) for bit in rng.choice(36, 5, False)) for _ in range(400)
    }
    fingerprints |= {fingerprint ^ 7 for fingerprint in list(fingerprints)[:50]}
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint bigint")
    roots_df = find_component_roots(
        simhash.find_near_duplicate_links(fingerprints_df, distance, key_blocks)
    )
    expected = {
        node: root
        for node, root in reference_duplicate_clusters(fingerprints, distance).items()
        if node != root
    }
    assert dict(collect_sorted_tuples(roots_df)) == expected


def test_connected_components_of_long_path_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(i + 1, i) for i in range(100)]
    edges += [sorted(rng.sample(range(200, 500), 2), reverse=True) for _ in range(220)]
    checkpoints_before = list_checkpoints(spark)
    roots_df = find_component_roots(table(spark, edges, "node bigint, parent bigint"))
    expected = {
        node: root
        for node, root in reference_connected_components(range(500), edges).items()
        if node != root
    }
    assert collect_sorted_tuples(roots_df) == sort_rows(expected.items())
    assert len(list_checkpoints(spark) - checkpoints_before) == 1


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
