from itertools import product

import numpy as np

from mixwell.plans import per_group
from tests import brute_force
from tests.brute_force import Model, is_finite, is_valid
from tests.helpers import assert_rows, group_by_key, collect_records


def test_label_numeric_column(spark, tables, tmp_path):
    events, models = tables["events"], {}
    for event_type in {row["event_type"] for row in events}:
        values = (row["value"] for row in events if row["event_type"] == event_type)
        x = np.array([[value] for value in values if is_finite(value)])
        start = Model.at([[x.mean() + step * x.std()] for step in (-1, 0, 1)])
        models[event_type] = brute_force.run_em(x, start, reg=1e-6, floor=1e-9).final
    rows = collect_records(
        per_group.label_numeric_column(spark, tables.folder, str(tmp_path))
    )

    def project_input_columns(records: list[dict]) -> list[str]:
        return sorted(
            repr((row["event_id"], row["event_type"], row["value"])) for row in records
        )

    assert project_input_columns(rows) == project_input_columns(events)
    for row in rows:
        if is_finite(row["value"]):
            model, x = models[row["event_type"]], np.array([[row["value"]]])
            assert row["cluster"] == model.clusters(x)[0]
            assert np.isclose(row["log_density"], model.log_density(x)[0])
        else:
            assert (row["cluster"], row["log_density"]) == (None, None)
    labelled_df = spark.read.parquet(f"{tmp_path}/labelled")
    assert labelled_df.columns == [*events[0], "cluster", "log_density"]
    stored = collect_records(spark.read.parquet(f"{tmp_path}/models"))
    assert {row["event_type"] for row in stored} == set(models)


def test_fit_with_cutoff(spark, tables, tmp_path, monkeypatch):
    expected = []
    rows_by_flag = group_by_key(tables["lineitem"], "l_returnflag")
    for (flag, rows), (name, cutoff) in product(
        rows_by_flag.items(), per_group.CUTOFFS.items()
    ):
        monkeypatch.setattr(brute_force, "CUTOFF", cutoff)
        measures = (
            [row[column] for column in per_group.UNSCALED_MEASURES] for row in rows
        )
        x = np.array([vector for vector in measures if is_valid(vector, 3)])
        start = Model.at([x.mean(axis=0) + step * x.std(axis=0) for step in (-1, 1)])
        run = brute_force.run_em(
            x, start._replace(covs=start.covs * x.var(axis=0)), order=3
        )
        sizes, rank = np.bincount(run.final.clusters(x), minlength=2), 2 + (
            name == "fine"
        )
        expected += [
            (flag, name, j, weight, rank, sizes[j], *run.outcome)
            for j, weight in enumerate(run.final.weights)
        ]
    result = per_group.fit_with_cutoff(spark, tables.folder, str(tmp_path))
    assert_rows(result, expected, key=3, rel=1e-6)
    saved = group_by_key(
        collect_records(spark.read.parquet(f"{tmp_path}/models")), "cutoff"
    )
    assert saved.keys() == set(per_group.CUTOFFS.values())
