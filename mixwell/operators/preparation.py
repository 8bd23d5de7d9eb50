"""Prepare data for fitting: filter valid rows, profile vectors and standardise numeric columns."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    isnotnull,
    lit,
    stddev_pop,
    when,
)

from mixwell.functions.vectors import (
    all_finite,
    has_non_finite,
    is_finite,
    is_valid_vector,
    vector_sql,
    vector_status,
)
from mixwell.operators.em import FitError


def filter_valid_rows(df: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Return rows whose ``features`` consist of exactly ``dim`` finite values."""
    return df.filter(is_valid_vector(vector_sql(df, features), dim))


def filter_rejected_rows(df: DataFrame, dim: int) -> DataFrame:
    """Return rows with invalid ``features``, with the rejection reason in ``status``."""
    rejected_df = df.filter(~is_valid_vector("features", dim))
    return rejected_df.withColumn("status", vector_status("features", dim))


def with_observation_day(points: DataFrame) -> DataFrame:
    """Drop rows with a null ``observed_at`` and add the observation date as ``day``."""
    timestamped_df = points.filter(isnotnull("observed_at"))
    return timestamped_df.withColumn("day", col("observed_at").cast("date"))


def profile_vectors(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total, invalid, clean and distinct clean ``features`` vectors for each length.

    ``dim`` is -1 for a null array. A clean vector is non-empty and contains only finite values.
    """
    finite = all_finite("features")
    profile_exprs = {
        "dim": coalesce(array_size("features"), lit(-1)),
        "with_null": ~finite & exists("features", lambda entry: entry.isNull()),
        "non_finite": has_non_finite("features"),
        "clean_vector": when(finite & (array_size("features") > 0), col("features")),
    }
    counts_df = df.groupBy(
        *by, *(expr.alias(name) for name, expr in profile_exprs.items())
    ).count()
    return counts_df.groupBy(*by, "dim").agg(
        F.sum("count").alias("n_rows"),
        F.expr("sum(IF(with_null, count, 0))").alias("n_with_null"),
        F.expr("sum(IF(non_finite, count, 0))").alias("n_non_finite"),
        F.expr("sum(IF(clean_vector IS NULL, 0, count))").alias("n_clean"),
        count("clean_vector").alias("n_distinct"),
    )


def infer_dimension(df: DataFrame) -> int:
    """Return the most common length among non-empty ``features`` with only finite values."""
    dim = array_size("features")
    counts_df = (
        df.filter(all_finite("features") & (dim > 0)).groupBy(dim.alias("dim")).count()
    )
    most_common = counts_df.orderBy(desc("count"), "dim").first()
    if most_common is None:
        raise FitError("the input holds no vectors")
    return most_common["dim"]


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with finite values in all of ``columns``."""
    return df.filter(reduce(and_, map(is_finite, columns)))


class Scaling(NamedTuple):
    """The mean and population standard deviation of numeric columns."""

    feature_names: list[str]
    feature_means: list[float]
    feature_stddevs: list[float]

    @classmethod
    def measure(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute scaling statistics for finite columns in one pass.

        Constant columns get a standard deviation of 1.
        """
        values = [col(name).cast("double") for name in columns]
        stddev_exprs = (
            when(F.min(v) < F.max(v), stddev_pop(v)).otherwise(1.0) for v in values
        )
        means, stddevs = df.agg(array(*map(avg, values)), array(*stddev_exprs)).first()
        if None in means:
            raise FitError(f"no row has finite values in {', '.join(columns)}")
        return cls(list(columns), means, stddevs)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the standardised columns as the vector ``features``."""
        scaled = (
            (col(name).cast("double") - mean) / stddev
            for name, mean, stddev in zip(*self)
        )
        return df.withColumn("features", array(*scaled))
