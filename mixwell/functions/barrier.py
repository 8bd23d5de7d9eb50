"""Optimisation barrier that prevents Catalyst from inlining expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each column is evaluated exactly once per row.

    Predicate pushdown inlines a projection's expressions into the filter, which would repeat
    parsing or density evaluation for every reference. Generator output is not inlined, while
    filters on the other columns are still pushed down to the scan.
    """
    packed = struct(
        *(column.alias(f"_once_{name}") for name, column in columns.items())
    )
    generated = df.select("*", inline(array(packed)))
    renamed = {name: col(f"_once_{name}") for name in columns}
    return generated.withColumns(renamed).drop(*generated.columns[-len(columns) :])
