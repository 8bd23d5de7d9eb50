import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mixwell.cli import discover_jobs
from mixwell.operators.em import FitError
from mixwell.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_tables(tables, tmp_path_factory) -> str:
    """Create an input folder where every table except ``mixture_models`` is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(Path(tables.folder, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    shutil.copyfile(
        Path(tables.folder, "mixture_models.parquet"), folder / "mixture_models.parquet"
    )
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        "anomaly_rates_by_source",
        "cluster_each_file",
        "cluster_silhouette",
        "refit_saved_reports",
        "weighted_coreset",
    ],
)
def test_job_returns_no_rows_on_empty_input(spark, empty_tables, job):
    assert discover_jobs()[job](spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "job", ["cluster_table", "fit_from_saved_start", "fit_univariate"]
)
def test_fit_raises_on_empty_input(spark, empty_tables, job):
    with pytest.raises(FitError):
        discover_jobs()[job](spark, empty_tables)
