import numpy as np
import pytest

from mixwell.operators.em import FitError
from mixwell.operators.reduction import Projection
from mixwell.operators.scoring import score
from mixwell.plans import clustering
from mixwell.sources.models import load_model
from tests import brute_force
from tests.brute_force import Model, parse_line
from tests.helpers import (
    assert_rows,
    assert_saved_model,
    group_by_key,
    create_points_df,
    collect_records,
    read_part_lines,
)


def _get_initial_rows(rows: list[dict]) -> list[dict]:
    initial_rows = sorted(
        (r for r in rows if r["start_of"] is not None), key=lambda r: r["start_of"]
    )
    assert [row["start_of"] for row in initial_rows] == [0, 1, 2]
    return initial_rows


def test_cluster_text_files_writes_model_and_all_points_in_order(
    spark, tables, tmp_path
):
    lines = [
        row["line_text"] or ""
        for row in sorted(tables["vector_lines"], key=lambda r: r["line_id"])
    ]
    (tmp_path / "in").mkdir()
    for file_index, chunk in enumerate(
        np.array_split(np.array(lines, dtype=object), 12)
    ):
        (tmp_path / "in" / f"{file_index:02d}.txt").write_bytes(
            "".join(f"{line}\n" for line in chunk).encode()
        )
    x = np.array([vector for *_, vector in map(parse_line, lines) if vector])

    output = clustering.cluster_text_files(
        spark, f"{tmp_path}/in", 3, f"{tmp_path}/out"
    )

    result = output.read_report()
    component_by_seed = {
        row["line_no"]: row["start_of"]
        for row in _get_initial_rows(collect_records(result))
    }
    history = brute_force.run_em(
        x, Model.at([x[line_no - 14] for line_no in component_by_seed])
    )
    header = [("weights", history.final.weights)]
    for _, mean, cov in zip(*history.final):
        header += [("mean", mean), *(("cov", line) for line in cov)]
    expected = [
        (n, kind, *line, *[None] * 5) for n, (kind, line) in enumerate(header, 1)
    ] + [
        (n, "point", None, None, None, *vector, label, component_by_seed.get(n))
        for n, (vector, label) in enumerate(zip(x, history.models[-2].clusters(x)), 14)
    ]
    assert_rows(result, expected, key=1)
    report = brute_force.parse_report(
        dict(enumerate(read_part_lines(tmp_path / "out/report"), 1))
    )
    assert np.array_equal(report.points, x)
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == len(lines) - len(x)


def test_cluster_text_files_accepts_any_shape_and_overwrites_report(spark, tmp_path):
    (tmp_path / "in.txt").write_text(
        "".join(f"{v} {v}\n" for v in (0, 0.1, 0.2, 9, 9.1, 9.2))
    )
    for k in (2, 1):
        output = clustering.cluster_text_files(
            spark, f"{tmp_path}/in.txt", k, f"{tmp_path}/out"
        )
        report_lines = read_part_lines(tmp_path / "out/report")
        assert output.read_report().count() == len(report_lines) == 1 + 3 * k + 6
    assert load_model(spark, f"{tmp_path}/out/model").factors.rank.tolist() == [1]


def test_cluster_table(spark, tables, tmp_path):
    rows, x = tables.valid()
    result = clustering.cluster_table(spark, tables.folder, str(tmp_path))

    seed_ids = dict(
        sorted(
            (row["component"], row["start_point_id"]) for row in collect_records(result)
        )
    )
    vectors_by_id = {row["point_id"]: row["features"] for row in rows}
    history = brute_force.run_em(
        x, Model.at([vectors_by_id[point_id] for point_id in seed_ids.values()])
    )
    labels = history.models[-2].clusters(x)
    counts = len(x), len(tables["points"]) - len(x)
    expected = [
        (*cell, seed_ids[cell[0]], (labels == cell[0]).sum(), *history.outcome, *counts)
        for cell in history.final.cells()
    ]
    assert_rows(result, expected, key=3)
    assignments_df = spark.read.parquet(f"{tmp_path}/assignments").select(
        "point_id", "cluster"
    )
    assert_rows(assignments_df, zip(vectors_by_id, labels), key=1)


@pytest.mark.parametrize(
    ("features", "message"),
    [
        ([[1.0], [1.0], [None], None], "distinct vectors"),
        ([[1.0], [1.0], [500.0]], "collapsed"),
    ],
)
def test_cluster_points_raises_descriptive_fit_error(
    spark, tmp_path, features, message
):
    with pytest.raises(FitError, match=message):
        clustering.cluster_points(
            create_points_df(spark, features), 2, str(tmp_path), dim=1
        )


def test_cluster_each_file(spark, tables, tmp_path):
    result = clustering.cluster_each_file(spark, tables.folder, str(tmp_path))

    actual_by_file = group_by_key(collect_records(result), "file_name")
    expected, expected_reports = [], {}
    for name, lines in group_by_key(tables["vector_lines"], "file_name").items():
        parsed = sorted(
            (row["line_id"], parse_line(row["line_text"])[2]) for row in lines
        )
        vectors_by_id = {line_id: vector for line_id, vector in parsed if vector}
        x = np.array(list(vectors_by_id.values()))
        if len(set(map(tuple, x))) < 3:
            expected += [
                (line_id, name, len(x), None, None, None) for line_id in vectors_by_id
            ]
            continue
        component_by_seed = {
            row["line_id"]: row["start_of"]
            for row in _get_initial_rows(actual_by_file[name])
        }
        assert (
            len({tuple(vectors_by_id[line_id]) for line_id in component_by_seed}) == 3
        )
        history = brute_force.run_em(
            x,
            Model.at([vectors_by_id[i] for i in component_by_seed]),
            limit=100,
            reg=1e-6,
        )
        labels = history.models[-2].clusters(x).tolist()
        expected_reports[name] = (x.tolist(), labels)
        expected += [
            (
                line_id,
                name,
                len(x),
                history.outcome[0],
                label,
                component_by_seed.get(line_id),
            )
            for line_id, label in zip(vectors_by_id, labels)
        ]
    assert_rows(result, expected, key=1)
    assert len(list((tmp_path / "reports").glob("report=*"))) == len(expected_reports)
    for name, partition in spark.read.parquet(f"{tmp_path}/report_index").collect():
        lines = read_part_lines(tmp_path / f"reports/report={partition}")
        report = brute_force.parse_report(dict(enumerate(lines, 1)))
        assert (report.points.tolist(), report.labels) == expected_reports.pop(name)
    assert not expected_reports
    invalid_rows = [
        row for row in tables["vector_lines"] if not parse_line(row["line_text"])[2]
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").select(
        "line_id", "line_text"
    )
    assert_rows(
        rejected_df, [(row["line_id"], row["line_text"]) for row in invalid_rows], key=1
    )


def test_reduce_and_cluster(spark, tables, tmp_path):
    rows, x = tables.valid("wide_points", 32)
    mean, cov = brute_force.mean_and_cov(x)
    principal_axes = brute_force.truncated_eigh(cov)[1][:, -8:]
    reduced = (x - mean) @ principal_axes
    initial_model = Model.at((tables.model("wide_start").means - mean) @ principal_axes)
    model = brute_force.run_em(reduced, initial_model).final
    reconstruction_error = ((x - mean) ** 2).sum(axis=1) - (reduced**2).sum(axis=1)
    labels = model.clusters(reduced)
    expected = zip(
        (row["wide_id"] for row in rows),
        labels,
        model.log_density(reduced),
        reconstruction_error,
    )
    result = clustering.reduce_and_cluster(spark, tables.folder, str(tmp_path))
    assert_rows(result, expected, key=1, abs=1e-6)
    projection = Projection.from_row(spark.read.parquet(f"{tmp_path}/model").first())
    projected_df = projection.apply(create_points_df(spark, x))
    rescored_df = score(projected_df, load_model(spark, f"{tmp_path}/model"), "cluster")
    assert_rows(rescored_df.select("id", "cluster"), enumerate(labels), key=1)


def test_cluster_embeddings(spark, tables, tmp_path):
    rows = [
        row
        for row in tables["embeddings"]
        if brute_force.is_valid(row["embedding"], 64)
    ]
    ids = [row["vec_id"] for row in rows]
    x = 8 * np.array([row["embedding"] for row in rows])
    result = clustering.cluster_embeddings(spark, tables.folder, str(tmp_path))

    component_by_seed = {
        row["vec_id"]: row["start_of"]
        for row in _get_initial_rows(collect_records(result))
    }
    model = brute_force.run_em(
        x, Model.at([x[ids.index(i)] for i in component_by_seed]), 3, 20, reg=0.01
    ).final
    expected = zip(
        ids, model.clusters(x), model.log_density(x), map(component_by_seed.get, ids)
    )
    assert_rows(result, expected, key=1)
    assert_saved_model(spark, tmp_path, model)


def test_cluster_table_columns(spark, tables, tmp_path):
    columns = clustering.LINE_ITEM_MEASURES
    measures = ([row[column] for column in columns] for row in tables["lineitem"])
    raw = np.array([vector for vector in measures if brute_force.is_valid(vector, 4)])
    centre, scale = raw.mean(axis=0), raw.std(axis=0)
    x = (raw - centre) / scale
    history = brute_force.run_em(
        x, Model.at([[z_score] * 4 for z_score in (-1, 0, 1)]), 3, 20, reg=1e-6
    )
    sizes = np.bincount(history.final.clusters(x), minlength=3)
    expected = [
        (
            c,
            columns[i],
            w,
            centre[i] + scale[i] * mean,
            scale[i] * cov**0.5,
            sizes[c],
            history.outcome[0],
        )
        for c, i, j, w, mean, cov in history.final.cells()
        if i == j
    ]
    result = clustering.cluster_table_columns(spark, tables.folder, str(tmp_path))
    assert_rows(result, expected, key=2)
    assert np.allclose(
        spark.read.parquet(f"{tmp_path}/model").first()["feature_stddevs"], scale
    )


def test_fit_univariate(spark, tables):
    x = np.array(
        [
            [row["value"]]
            for row in tables["events"]
            if brute_force.is_finite(row["value"])
        ]
    )
    history = brute_force.run_em(
        x,
        Model.at([[x.mean() + z_score * x.std()] for z_score in (-1, 0, 1)]),
        limit=100,
    )
    sizes = np.bincount(history.final.clusters(x), minlength=3)
    expected = [
        (c, *parameters, sizes[c], *history.outcome)
        for c, _, _, *parameters in history.final.cells()
    ]
    assert_rows(clustering.fit_univariate(spark, tables.folder), expected, key=1)
