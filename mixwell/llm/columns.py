"""Column expressions and Arrow UDF helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from mixwell.functions.arrow import lengths
from mixwell.llm.arrays import sizes_to_bounds, slices_by_weight

# Process batches in chunks of about this many bytes to bound the size of temporary arrays.
STEP_BYTES = 2**20
_ROW_BYTES = 64

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * STEP_BYTES

ROW_KEY_TYPE = "struct<anonymous: boolean, doc_id: bigint, content: bigint>"


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with the empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key() -> Column:
    """Build a composite key that identifies documents even when ids are null or duplicated.

    The key sorts by id, nulls last. Only rows with the same id and text share a key. It is never
    null and is deterministic across task retries.
    """
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("content"),
    )


def make_arrow_udf(
    func: Callable[[pa.Array], object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps an Arrow array to one output value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slices_by_weight(
                _estimate_row_bytes(values) + _ROW_BYTES, STEP_BYTES
            ):
                yield pa.array(func(values[chunk]), arrow_type)

    _configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, spark_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping | list[dict]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over size-bounded batches. ``func`` returns named columns or row dicts."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_bytes = sum(map(_estimate_row_bytes, batch.columns)) + _ROW_BYTES
            for chunk in slices_by_weight(row_bytes, STEP_BYTES):
                result = func(batch[chunk])
                if isinstance(result, list):
                    yield pa.RecordBatch.from_pylist(result, arrow_schema)
                else:
                    yield pa.RecordBatch.from_pydict(result, arrow_schema)

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_in_chunks, spark_schema)


def to_struct_array(**fields: object) -> pa.Array:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size, unless the session already sets it.

    Every task holds several off-heap copies of a batch, which is costly at Spark's 64 MB default.
    The setting is not restored afterwards because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    arrow_type = values.type
    if arrow_type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_struct(arrow_type):
        return sum(map(_estimate_row_bytes, values.flatten()))
    if pa.types.is_list(arrow_type) and pa.types.is_primitive(arrow_type.value_type):
        return lengths(values) * max(1, arrow_type.value_type.bit_width // 8)
    if pa.types.is_list(arrow_type):
        return np.diff(
            sizes_to_bounds(_estimate_row_bytes(values.flatten()))[
                sizes_to_bounds(lengths(values))
            ]
        )
    return np.full(len(values), 8)
