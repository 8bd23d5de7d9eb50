"""Read, parse and write text files with one vector per line."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    element_at,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    row_number,
    size,
    split,
    struct,
    substring_index,
    url_decode,
    when,
)

from mixwell.functions.barrier import with_computed_once
from mixwell.functions.text import (
    SEPARATORS,
    format_line,
    is_numeric_line,
    split_fields,
)
from mixwell.functions.vectors import OK, all_finite
from mixwell.operators.joins import LookupTable
from mixwell.workspace import with_fixed_splits

# Sorting the result of ``scan_lines`` by these columns restores the order of the input.
INPUT_ORDER = ("file_path", "split_start", "sequence")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``line_text`` plus the ``INPUT_ORDER`` columns.

    Only a line feed ends a line. A carriage return is treated as whitespace, like space and tab.
    """
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("sequence"),
        col("value").alias("line_text"),
    )


def number_lines(scanned_lines: DataFrame, per_file: bool = False) -> DataFrame:
    """Replace the ``INPUT_ORDER`` columns with a 1-based ``line_no``. The input must be unfiltered.

    Lines are numbered within their input split and offset by the row counts of preceding splits.
    This takes one counting pass but avoids sorting or materializing the lines.
    """
    lines = with_fixed_splits(scanned_lines)
    split_key = ["file_path", "split_start"]
    split_sizes = lines.groupBy(*split_key).agg(
        count("*").alias("size"), F.max("sequence").alias("last")
    )
    running_window = Window.partitionBy(["file_path"] if per_file else []).orderBy(
        *split_key
    )
    offset = F.sum("size").over(running_window) - col("last")
    with_offsets = LookupTable(
        split_sizes.select(*split_key, offset.alias("shift")), split_key
    ).attach_to(lines, "sequence")
    line_no = col("sequence") + col("shift")
    return with_offsets.withColumn("line_no", line_no).drop(*INPUT_ORDER, "shift")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as ``line_id``, ``file_name`` and ``line_text``."""
    lines = scan_lines(spark, path).withColumn(
        "file_name", extract_file_name("file_path")
    )
    return number_lines(lines).select(
        col("line_no").alias("line_id"), "file_name", "line_text"
    )


def extract_file_name(uri_col: str) -> Column:
    """Return the URL-decoded last segment of a file URI, preserving literal plus signs."""
    return url_decode(replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B")))


def parse_vectors(
    lines: DataFrame,
    dim: int | Column | None = None,
    separator: str | Column | None = None,
) -> DataFrame:
    """Parse ``line_text`` into ``features``, adding ``n_fields`` and ``status``.

    Lines are split on the named ``separator``, defaulting to commas if present, else whitespace.
    Rows with status ``ok`` have null ``line_text``; all others have null ``features``.
    The other statuses are ``blank``, ``bad_number`` and, if ``dim`` is given, ``wrong_length``,
    checked in that order. Pass ``dim`` and ``separator`` as columns to vary them per line.
    """
    text = col("line_text")

    def apply_with_separator(func: Callable[..., Column]) -> Column:
        if not isinstance(separator, Column):
            return func(text, separator)
        cases = (when(separator == name, func(text, name)) for name in SEPARATORS)
        return coalesce(*cases, func(text))

    numbers = when(
        apply_with_separator(is_numeric_line), col("_fields").try_cast("array<double>")
    )
    status = (
        when(col("n_fields") == 0, "blank")
        .when(~all_finite("features"), "bad_number")
        .when(col("n_fields") != lit(dim).cast("int"), "wrong_length")
        .otherwise(OK)
    )
    tokenized = lines.withColumn("_fields", apply_with_separator(split_fields))
    return (
        with_computed_once(tokenized, n_fields=size("_fields"), features=numbers)
        .drop("_fields")
        .withColumn("status", status)
        .withColumn("features", when(col("status") == OK, col("features")))
        .withColumn("line_text", when(col("status") != OK, text))
    )


def detect_formats(lines: DataFrame) -> DataFrame:
    """Detect each file's format, returning one row per ``file_name`` and candidate ``separator``.

    ``n_lines`` is the file's line count, ``dim`` is the most frequent vector length (the largest on
    ties), and ``n_vectors`` counts the vectors of that length. ``is_chosen`` marks the separator
    with the highest nonzero ``n_vectors``, breaking ties by the order of ``SEPARATORS``.
    """
    text = col("line_text")

    def get_vector_length(separator: str) -> Column:
        numbers = split_fields(text, separator).try_cast("array<double>")
        return when(
            is_numeric_line(text, separator) & all_finite(numbers), size(numbers)
        )

    lengths = posexplode(array(*map(get_vector_length, SEPARATORS))).alias(
        "position", "dim"
    )
    counts = (
        lines.select("file_name", lengths)
        .groupBy("file_name", "position", "dim")
        .count()
    )
    most_frequent = F.max(when(isnotnull("dim"), struct("count", "dim")))
    candidates = counts.groupBy("file_name", "position").agg(
        F.sum("count").alias("n_lines"),
        most_frequent["dim"].alias("dim"),
        coalesce(most_frequent["count"], lit(0)).alias("n_vectors"),
    )
    rank_window = Window.partitionBy("file_name").orderBy(desc("n_vectors"), "position")
    return candidates.select(
        "file_name",
        lit(list(SEPARATORS))[col("position")].alias("separator"),
        "n_lines",
        "dim",
        "n_vectors",
        ((row_number().over(rank_window) == 1) & (col("n_vectors") > 0)).alias(
            "is_chosen"
        ),
    )


def filter_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed lines, without their text and status."""
    return parsed.filter(col("status") == OK).drop("line_text", "status")


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their text and status."""
    return parsed.filter(col("status") != OK).drop("features")


def write_text(
    lines: DataFrame, text: Column, folder: str, name: str, *partition_by: str
) -> str:
    """Write ``text`` to the directory ``name`` in ``folder`` in overwrite mode; return its path."""
    path = f"{folder}/{name}"
    lines.select(*partition_by, text).write.mode("overwrite").partitionBy(
        *partition_by
    ).text(path)
    return path


def write_assignments(
    labelled: DataFrame, folder: str, name: str = "assignments"
) -> str:
    """Write each row's ``features`` and ``cluster`` as a line, in any order; return the path."""
    return write_text(
        labelled, format_line(col("features"), col("cluster")), folder, name
    )


def read_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``features`` and ``cluster`` written by ``write_assignments``."""
    fields = spark.read.text(path).select(split("value", ",").alias("fields"))
    return fields.select(
        F.slice("fields", 1, size("fields") - 1)
        .cast("array<double>")
        .alias("features"),
        element_at("fields", -1).cast("int").alias("cluster"),
    )
