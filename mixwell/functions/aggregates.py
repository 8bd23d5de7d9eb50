"""Aggregates over array columns."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import col, collect_list, lit, named_struct, sort_array


def sum_arrays_elementwise(column: str) -> Column:
    """Sum equal-length arrays element-wise, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(column))))


def collect_in_order(position: Column | str, value: Column | str) -> Column:
    """Collect a group's values into an array sorted by position. Use only on model-sized groups."""
    pair = named_struct(lit("position"), position, lit("value"), value)
    return sort_array(collect_list(pair))["value"]
