import os
from pathlib import Path

import duckdb
import pytest

from mixwell.plans import archive, exchange, plain_sql, statistics
from tests.helpers import assert_rows


@pytest.mark.parametrize(
    ("job", "sql", "key"),
    [
        (exchange.read_vectors, plain_sql.PARSED_LINES_SQL, 1),
        (statistics.vector_profile, plain_sql.VECTOR_PROFILE_SQL, 2),
        (archive.import_report_models, plain_sql.REPORT_MODELS_SQL, 4),
        (exchange.save_and_reload_models, plain_sql.MODEL_TEXT_FIELDS_SQL, 3),
        (exchange.export_report, plain_sql.LABELLED_REPORT_SQL, 1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, job, sql, key):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as conn:
        for table_path in data_dir.glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = conn.sql(sql)
        result = job(spark, str(data_dir))
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall(), key, rel=0, abs=0)
