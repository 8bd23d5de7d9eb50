import pytest
from pyspark.sql.functions import xxhash64

from mixwell.plans.exchange import upsert_assignments
from mixwell.sources.assignments import AssignmentTable
from mixwell.sources.models import load_saved_model
from mixwell.sources.tables import read_table, create_small_df
from mixwell.sources.versioned import DELETED, VersionedTable
from tests.helpers import assert_rows


def _create_changes_df(spark, values: dict):
    rows = [{"key": k, "value": v, DELETED: v is None} for k, v in values.items()]
    return create_small_df(spark, rows, f"key int, value string, {DELETED} boolean")


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(
        spark, f"{tmp_path}/table", "key int, value string", ["key"], compact_after=2
    )


def test_upserts_and_deletes_apply_in_order_across_compaction(spark, table, tmp_path):
    assert table.read().count() == 0
    expected_state = {}
    batches = (
        {1: "a", 2: "b", 9: None},
        {2: None, 3: "c"},
        {2: "d", 3: None},
        {1: None},
        {4: "e"},
    )
    for batch in batches:
        table.upsert(_create_changes_df(spark, batch))
        expected_state |= batch
        assert_rows(
            table.read(), [pair for pair in expected_state.items() if pair[1]], key=1
        )
    version_types = [
        folder.name.split("-")[1] for folder in sorted((tmp_path / "table").iterdir())
    ]
    assert version_types == ["full", "changes", "changes", "full", "changes"]


def test_writer_deletes_only_its_own_superseded_versions(spark, table, tmp_path):
    table.upsert(_create_changes_df(spark, {0: "earlier"}))
    schema = "key int, value string"
    second_writer = VersionedTable(
        spark, f"{tmp_path}/table", schema, ["key"], compact_after=1, retain=1
    )
    for key in range(1, 6):
        second_writer.upsert(_create_changes_df(spark, {key: "later"}))
    assert sorted(
        int(folder.name[:10]) for folder in (tmp_path / "table").iterdir()
    ) == [0, 4, 5]
    assert second_writer.read().count() == 6


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(_create_changes_df(spark, {1: "a"}))
    failing_df = spark.range(100).selectExpr(
        "int(id) AS key", "IF(id < 99, 'b', raise_error('stop')) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df)
    assert_rows(table.read(), [(1, "a")], key=1)
    table.upsert(_create_changes_df(spark, {2: "c"}), version=1)
    assert_rows(table.read(), [(1, "a"), (2, "c")], key=1)
    with pytest.raises(ValueError, match="already past"):
        table.upsert(_create_changes_df(spark, {2: "d"}), version=1)


def test_apply_edits_is_order_independent_and_idempotent(spark, tables, tmp_path):
    assignments = AssignmentTable(
        spark, str(tmp_path), load_saved_model(spark, tables.folder)
    )
    assignments.load(read_table(spark, tables.folder, "points"))
    edits_df = read_table(spark, tables.folder, "point_edits")
    in_first_batch = xxhash64("edit_id") < 0
    for batch_df in (
        edits_df.filter(in_first_batch),
        edits_df.filter(~in_first_batch),
        edits_df.filter(in_first_batch),
    ):
        assignments.apply_edits(batch_df)
    assert_rows(
        assignments.read(), upsert_assignments(spark, tables.folder).collect(), key=1
    )
