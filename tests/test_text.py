from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from mixwell import Mixture, workspace
from mixwell.sources import reports, text
from mixwell.sources.tables import overwrite_table
from mixwell.streaming.labelling import LineLabeller
from mixwell.streaming.runner import read_text_stream
from mixwell.workspace import default_settings
from tests.helpers import (
    assert_rows,
    create_points_df,
    collect_records,
    read_part_lines,
)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    for file_index, values in enumerate(
        np.split(np.arange(1, 3001), [5, 5, 2500, 2990])
    ):
        (tmp_path / f"{file_index}.txt").write_text(
            "".join(f"{value}\n" for value in values)
        )
    shared_folder = Path(workspace.get_shared_folder(spark).removeprefix("file:"))
    files_before = set(shared_folder.rglob("*.parquet"))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_df = text.number_lines(text.scan_lines(spark, str(tmp_path)))
    assert set(shared_folder.rglob("*.parquet")) == files_before
    expected = [(n, str(n)) for n in range(1, 3001)]
    assert_rows(numbered_df.select("line_no", "line_text"), expected, key=1)


def test_floats_round_trip_bit_for_bit(spark, tmp_path):
    random_floats = (
        np.random.default_rng(6).integers(2**64, size=3000, dtype=np.uint64).view(float)
    )
    edge_cases = [1e-5, 12345678.9, -0.0, 5e-324, 2e-3, 1.7976931348623157e308, 2.0**63]
    values = np.append(random_floats[np.isfinite(random_floats)], edge_cases)
    labelled_df = create_points_df(spark, values[:, None]).withColumn(
        "cluster", col("id")
    )
    path = text.write_assignments(labelled_df, str(tmp_path))
    rows = collect_records(text.read_assignments(spark, path).orderBy("cluster"))
    assert np.array([row["features"] for row in rows]).tobytes() == values.tobytes()


def test_report_is_globally_sorted_and_partitioned_by_input_size(
    spark, tmp_path, monkeypatch
):
    df = spark.range(500).selectExpr(
        "id", "array(id / 4, -1D) AS features", "1 AS cluster"
    )
    labelled_df = overwrite_table(df, str(tmp_path), "labelled")
    input_bytes = sum(part.stat().st_size for part in tmp_path.glob("labelled/part-*"))
    monkeypatch.setattr(workspace, "SORT_TASK_BYTES", input_bytes // 14 + 1)
    monkeypatch.setattr(workspace, "task_count", lambda _spark: 2)
    model = Mixture([0.25, 0.75], [[1, 2], [3, 4]], [np.eye(2), [[2, 0.5], [0.5, 3]]])
    reports.write_report(model, labelled_df.repartition(5), ["id"], str(tmp_path))
    header = [
        "0.25, 0.75",
        "1.0, 2.0",
        "1.0, 0.0",
        "0.0, 1.0",
        "3.0, 4.0",
        "2.0, 0.5",
        "0.5, 3.0",
    ]
    assert len(list((tmp_path / "report").glob("part-*"))) == 14
    assert read_part_lines(tmp_path / "report") == header + [
        f"{i / 4}, -1.0, 1" for i in range(500)
    ]


def test_models_are_parsed_from_report_folder(spark, tmp_path):
    (tmp_path / "first run.txt").write_text("0.25, 0.75\n1\n2\n9\n0.5\n1.5, 0\n8, 1\n")
    (tmp_path / "second run.txt").write_text("1.0\n3, 4\n1, 0\n")
    models_df = reports.read_models(reports.read_archive(spark, str(tmp_path)))
    expected = [
        ("first run.txt", True, 2, 1, [0.25, 0.75], [[1], [9]], [[[2]], [[0.5]]]),
        ("second run.txt", False, *[None] * 5),
    ]
    assert_rows(models_df, expected, key=1)


@pytest.mark.parametrize("crash", [False, True])
def test_file_stream_processes_each_file_exactly_once(spark, tmp_path, crash):
    input_folder = tmp_path / "inbox"
    input_folder.mkdir()
    job = LineLabeller(spark, f"{tmp_path}/out", Mixture.around([[0, 0], [9, 9]]))
    (input_folder / "Log 1+2 100%.txt").write_text("0 1\n\n9,8\r\n8 8")
    job.catch_up(read_text_stream(spark, str(input_folder)))
    if crash:
        for name in ("0", ".0.crc"):
            (tmp_path / "out/checkpoint/commits" / name).unlink()
    (input_folder / "b.csv").write_text("x,y\n1,1\n")
    (input_folder / "c.csv").write_text("1,1,1\n")

    counts_df = job.catch_up(
        read_text_stream(spark, str(input_folder), files_per_batch=1)
    )

    first_file_counts = [
        ("Log 1+2 100%.txt", cluster, n) for cluster, n in ((-1, 1), (0, 1), (1, 2))
    ]
    assert_rows(
        counts_df,
        [*first_file_counts, ("b.csv", -1, 1), ("b.csv", 0, 1), ("c.csv", -1, 1)],
        key=2,
    )
    rejected = [("", "blank"), ("x,y", "bad_number"), ("1,1,1", "wrong_length")]
    assert_rows(job.quarantined().select("line_text", "status"), rejected, key=1)
    assert job.labelled().count() == 4
