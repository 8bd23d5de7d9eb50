import re
from collections import Counter

import numpy as np

from mixwell.plans import exchange
from mixwell.sources.models import load_saved_model
from tests import brute_force
from tests.brute_force import Model, parse_line
from tests.helpers import assert_rows, group_by_key, read_part_lines, vectors


def _expected_model_lines(model: Model) -> list[tuple[str, np.ndarray]]:
    lines = [("weights", model.weights)]
    for _, mean, cov in zip(*model):
        lines += [("mean", mean), *(("cov", line) for line in cov)]
    return lines


def test_read_vectors_preserves_rejected_line_text(spark, tables, tmp_path):
    expected, expected_rejected = [], []
    for row in tables["vector_lines"]:
        status, n_fields, vector = parse_line(row["line_text"])
        expected.append(
            (
                row["line_id"],
                row["file_name"],
                status,
                n_fields,
                *(vector or [None] * 3),
            )
        )
        if vector is None:
            expected_rejected.append((row["line_id"], row["line_text"], status))
    result = exchange.read_vectors(spark, tables.folder, str(tmp_path))
    assert_rows(result, expected, key=1, rel=0, abs=0)
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").select(
        "line_id", "line_text", "status"
    )
    assert_rows(rejected_df, expected_rejected, key=1)


def test_label_text_files(spark, tables, tmp_path):
    lines = [row["line_text"] or "" for row in tables["vector_lines"]]
    (tmp_path / "in.txt").write_bytes("".join(f"{line}\n" for line in lines).encode())
    x = np.array([vector for *_, vector in map(parse_line, lines) if vector])
    expected = [
        (*vector, label) for vector, label in zip(x, tables.model().clusters(x))
    ]
    model = load_saved_model(spark, tables.folder)
    for _ in range(2):
        result = exchange.label_text_files(
            spark, f"{tmp_path}/in.txt", model, f"{tmp_path}/out"
        )
        assert_rows(result, expected, key=4)
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == len(lines) - len(x)


def test_export_report(spark, tables, tmp_path):
    (_, x), model = tables.valid(), tables.model()
    lines = [(kind, *values, None) for kind, values in _expected_model_lines(model)]
    lines += [("point", *vector, label) for vector, label in zip(x, model.clusters(x))]
    result = exchange.export_report(spark, tables.folder, str(tmp_path))
    assert_rows(
        result, [(n, *line) for n, line in enumerate(lines, 1)], key=1, rel=0, abs=0
    )
    report = brute_force.parse_report(
        dict(enumerate(read_part_lines(tmp_path / "report"), 1))
    )
    assert np.array_equal(report.points, x) and np.array_equal(
        report.model.covs, model.covs
    )


def test_save_and_reload_models(spark, tables):
    expected = [
        (row["model_id"], line_no, field_no, value)
        for row in tables["source_models"]
        for line_no, (_, values) in enumerate(_expected_model_lines(Model.of(row)), 1)
        for field_no, value in enumerate(values)
    ]
    assert_rows(
        exchange.save_and_reload_models(spark, tables.folder),
        expected,
        key=3,
        rel=0,
        abs=0,
    )


def test_upsert_assignments(spark, tables):
    edits = sorted(
        tables["point_edits"], key=lambda row: (row["edited_at"], row["edit_id"])
    )
    latest = {row["point_id"]: row for row in [*tables["points"], *edits]}.values()
    rows = [
        r
        for r in latest
        if not r.get("deleted") and brute_force.is_valid(r["features"], 3)
    ]
    x, model = vectors(rows), tables.model()
    scored = zip(rows, model.clusters(x), model.log_density(x))
    expected = [
        (row["point_id"], *scores, row.get("edit_id")) for row, *scores in scored
    ]
    assert_rows(exchange.upsert_assignments(spark, tables.folder), expected, key=1)


def test_detect_file_formats(spark, tables, tmp_path):
    patterns = {"comma": ",", "semicolon": ";", "tab": "\t", "blanks": "[ \t\r]+"}

    def parse_vector(row: dict, separator: str) -> list[float]:
        fields = re.split(patterns[separator], (row["line_text"] or "").strip(" \t\r"))
        return brute_force.numbers(fields) or []

    expected, expected_vectors = [], {}
    for name, rows in group_by_key(tables["vector_lines"], "file_name").items():
        modal_dims = {}
        for separator in patterns:
            dim_counts = Counter(
                filter(None, (len(parse_vector(row, separator)) for row in rows))
            )
            modal_dims[separator] = max(
                ((n, dim) for dim, n in dim_counts.items()), default=(0, None)
            )
        best_separator = max(patterns, key=lambda separator: modal_dims[separator][0])
        for separator, (n, dim) in modal_dims.items():
            expected.append(
                (
                    name,
                    separator,
                    len(rows),
                    dim,
                    n,
                    separator == best_separator and n > 0,
                )
            )
        parsed = {row["line_id"]: parse_vector(row, best_separator) for row in rows}
        expected_vectors |= {
            line_id: x
            for line_id, x in parsed.items()
            if len(x) == modal_dims[best_separator][1]
        }
    assert_rows(
        exchange.detect_file_formats(spark, tables.folder, str(tmp_path)),
        expected,
        key=2,
    )
    vectors_df, rejected_df = map(
        spark.read.parquet, (f"{tmp_path}/vectors", f"{tmp_path}/rejected")
    )
    assert_rows(
        vectors_df.select("line_id", "features"), expected_vectors.items(), key=1
    )
    invalid_rows = (
        row for row in tables["vector_lines"] if row["line_id"] not in expected_vectors
    )
    expected_rejected = [(row["line_id"], row["line_text"]) for row in invalid_rows]
    assert_rows(rejected_df.select("line_id", "line_text"), expected_rejected, key=1)
