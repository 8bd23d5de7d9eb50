"""Validation checks and accessors for ``array<double>`` columns."""

import json
import math

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    coalesce,
    expr,
    from_json,
    get,
    isnull,
    lit,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

OK = "ok"

_MAX_UNROLLED_CHECKS = 8


def literal_sql(values: ArrayLike) -> str:
    """Build a full-precision SQL literal for a double or nested arrays of doubles."""
    if np.ndim(values):
        return f"array({', '.join(map(literal_sql, values))})"
    number = float(values)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def literal(values: ArrayLike) -> Column:
    """Build a constant column of nested double arrays as one expression, regardless of size."""
    array = np.asarray(values, dtype=np.float64)
    schema = "array<" * array.ndim + "double" + ">" * array.ndim
    return from_json(lit(json.dumps(array.tolist())), schema)


def vector_sql(df: DataFrame, column: str) -> str:
    """Build SQL to cast a column to ``array<double>``. Scalars become single-element arrays."""
    quoted = f"`{column.replace('`', '``')}`"
    is_array = isinstance(df.selectExpr(quoted).schema[0].dataType, ArrayType)
    return f"CAST({quoted if is_array else f'array({quoted})'} AS array<double>)"


def with_features(df: DataFrame, column: str) -> DataFrame:
    """Add or replace ``features`` using an array column or a scalar numeric column."""
    return df.withColumn("features", expr(vector_sql(df, column)))


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def has_non_finite(vector: Column | str) -> Column:
    """Check for NaN or infinite elements; return null instead of false if an element is null."""
    return (
        array_contains(vector, math.nan)
        | array_contains(vector, math.inf)
        | array_contains(vector, -math.inf)
    )


def all_finite(vector: Column | str) -> Column:
    """Check that the array is non-null and contains only finite numbers."""
    return coalesce(~has_non_finite(vector), lit(False))


def is_valid_vector(vector: str, dim: int | Column) -> Column:
    """Check that the array has exactly ``dim`` elements, all finite. Never returns null.

    ``vector`` is a column name or SQL expression.
    """
    if isinstance(dim, Column) or dim > _MAX_UNROLLED_CHECKS:
        return array_size(expr(vector)).eqNullSafe(dim) & all_finite(expr(vector))
    checks = (f"abs(get({vector}, {i})) < double('inf')" for i in range(dim))
    return expr(
        f"coalesce(array_size({vector}) = {dim} AND {' AND '.join(checks)}, false)"
    )


def vector_status(vector: Column | str, dim: int) -> Column:
    """Return ``ok`` or the first failed check: ``missing``, ``wrong_length`` or ``not_finite``."""
    return (
        when(isnull(vector), "missing")
        .when(array_size(vector) != dim, "wrong_length")
        .when(~all_finite(vector), "not_finite")
        .otherwise(OK)
    )


def entries(vector: Column | str, dim: int, prefix: str) -> list[Column]:
    """Extract the first ``dim`` elements as columns ``prefix0``, ``prefix1`` and so on."""
    return [get(vector, i).alias(f"{prefix}{i}") for i in range(dim)]


def subtract(left: Column | str, right: Column | str) -> Column:
    """Return the element-wise difference of two vectors."""
    return zip_with(left, right, lambda a, b: a - b)


def total(vector: Column | str) -> Column:
    """Return the sum of a vector's elements."""
    return aggregate(vector, lit(0.0), lambda acc, value: acc + value)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return total(zip_with(left, right, lambda a, b: a * b))


def trace(matrix: Column | str) -> Column:
    """Return the sum of a square matrix's diagonal."""
    return total(transform(matrix, lambda row, i: row[i]))
