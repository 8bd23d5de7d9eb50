"""Input table schemas and readers for the built-in jobs, and a plain Parquet writer."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mixwell.model import PARAMETER_SCHEMA
from mixwell.operators.preparation import filter_valid_rows

POINT_DIM = 3
WIDE_DIM = 32
EMBEDDING_DIM = 64

SCHEMAS = {
    "points": (
        "point_id bigint, source_id bigint, observed_at timestamp_ntz, features array<double>, "
        "label int"
    ),
    "point_feed": (
        "event_id bigint, source_id bigint, observed_at timestamp_ntz, sent_at timestamp_ntz, "
        "features array<double>"
    ),
    "point_edits": (
        "edit_id bigint, point_id bigint, edited_at timestamp_ntz, deleted boolean, "
        "features array<double>"
    ),
    "wide_points": "wide_id bigint, features array<double>",
    "vector_lines": "line_id bigint, file_name string, line_text string",
    "report_lines": "report_id bigint, line_no bigint, line_text string",
    "mixture_models": f"model_name string, {PARAMETER_SCHEMA}",
    "source_models": (
        f"model_id bigint, source_id bigint, valid_from timestamp_ntz, {PARAMETER_SCHEMA}"
    ),
    "gaussian_specs": (
        "source_id bigint, mean array<double>, cov_scalar double, cov_diag array<double>, "
        "cov_matrix array<array<double>>, draws int"
    ),
    # The schemas below declare only the columns that the jobs use.
    "embeddings": "vec_id bigint, embedding array<float>",
    "events": "value double",
    "lineitem": (
        "l_orderkey bigint, l_quantity double, l_extendedprice double, l_discount double, "
        "l_tax double, l_returnflag string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``points``."""
    return filter_valid_rows(read_table(spark, data_dir, "points"), POINT_DIM)


def read_valid_wide_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``wide_points``."""
    return filter_valid_rows(read_table(spark, data_dir, "wide_points"), WIDE_DIM)


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as models or fit metrics."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def overwrite_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the table ``name`` in ``folder`` in overwrite mode, and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
