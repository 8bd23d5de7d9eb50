import numpy as np
import pytest

from mixwell import Mixture, cli
from mixwell.sources.models import load_model, save_model
from tests.helpers import read_part_lines

pytestmark = pytest.mark.usefixtures("spark")

X = np.random.default_rng(8).normal(size=(60, 2)) + np.repeat([0, 12], 30)[:, None]


def test_label_text_reproduces_cluster_text_assignments(tmp_path, capsys):
    np.savetxt(tmp_path / "in.txt", X)
    input_path = f"{tmp_path}/in.txt"
    fit_dir = f"{tmp_path}/fit"
    assert cli.main(["cluster-text", input_path, "2", fit_dir, "--seed", "3"]) == 0
    assert "log_likelihood" in capsys.readouterr().out
    assert (
        cli.main(["label-text", input_path, f"{fit_dir}/model", f"{tmp_path}/new"]) == 0
    )
    assert (
        read_part_lines(tmp_path / "new/assignments")
        == read_part_lines(tmp_path / "fit/report")[7:]
    )


def test_cluster_files_clusters_each_file_separately(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, rows in (("a b.txt", X), ("c.txt", X[::2]), ("short.txt", X[:1])):
        np.savetxt(tmp_path / "in" / name, rows)
    assert cli.main(["cluster-files", f"{tmp_path}/in", "2", f"{tmp_path}/out"]) == 0
    index = spark.read.parquet(f"{tmp_path}/out/report_index").collect()
    line_counts = {
        name: len(read_part_lines(tmp_path / f"out/reports/report={report_id}"))
        for name, report_id in index
    }
    assert line_counts == {"a b.txt": 7 + 60, "c.txt": 7 + 30}


def test_cluster_text_accepts_separator_and_cutoff_options(spark, tmp_path):
    np.savetxt(tmp_path / "in.txt", X * [1, 1e-6], delimiter=";")
    command = ["cluster-text", f"{tmp_path}/in.txt", "1", str(tmp_path)]
    assert cli.main([*command, "--separator", "semicolon", "--cutoff", "1e-15"]) == 0
    assert load_model(spark, f"{tmp_path}/model").factors.rank.tolist() == [2]


def test_watch_text_labels_files_in_input_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    np.savetxt(tmp_path / "in/a.txt", X)
    save_model(spark, Mixture.around([[0, 0], [12, 12]]), str(tmp_path))
    directories = (f"{tmp_path}/{name}" for name in ("in", "model", "out"))
    assert cli.main(["watch-text", *directories, "--once"]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/labelled").filter("cluster = 1").count()
        == 30
    )


def test_cluster_table_builds_features_from_scalar_columns(spark, tmp_path):
    spark.createDataFrame(X.tolist(), "a double, b float").write.parquet(
        f"{tmp_path}/in"
    )
    command = [
        "cluster-table",
        f"{tmp_path}/in",
        "2",
        f"{tmp_path}/out",
        "--features",
        "array(a, b)",
    ]
    assert cli.main(command) == 0
    assignments_df = spark.read.parquet(f"{tmp_path}/out/assignments")
    assert assignments_df.columns == ["a", "b", "features", "cluster"]


def test_runs_job_by_name(spark, tables, tmp_path):
    assert (
        cli.main(["run", "top_anomalies", tables.folder, "--output", str(tmp_path)])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 100


def test_failed_fit_prints_error_and_exits_nonzero(tmp_path, capsys):
    (tmp_path / "in.txt").write_text("1 2\n1 2\n")
    assert cli.main(["cluster-text", f"{tmp_path}/in.txt", "2", f"{tmp_path}/out"]) == 1
    assert "at least 2 distinct vectors" in capsys.readouterr().err
