"""Read and write text reports containing a model and its labelled points.

Line 1 has the ``k`` weights. Each component follows with its mean on one line and its covariance
on ``d`` lines. Every later line has a point's ``d`` features and its cluster. A report is written
as a folder of part files; concatenating them in filename order gives the full text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    sha2,
    size,
    split,
    when,
)

from mixwell.functions.aggregates import collect_in_order
from mixwell.functions.barrier import with_computed_once
from mixwell.functions.text import INTEGER_PATTERN, parse_csv_numbers, format_line
from mixwell.functions.vectors import is_valid_vector
from mixwell.model import Mixture
from mixwell.operators.joins import LookupTable
from mixwell.sources.models import create_model_df, to_components
from mixwell.sources.tables import overwrite_table
from mixwell.sources.text import extract_file_name, number_lines, scan_lines, write_text
from mixwell.workspace import estimate_sort_partitions

# Part numbers are padded to five digits, so filenames only sort correctly up to this limit.
MAX_PART_FILES = 100_000


def build_model_lines(components: DataFrame, key: str) -> DataFrame:
    """Convert a component table to model lines: the key, 1-based ``line_no`` and ``numbers``."""
    weight_lines = components.groupBy(key).agg(
        lit(1).alias("line_no"),
        collect_in_order("component", "weight").alias("numbers"),
    )
    first_line = 2 + col("component") * (1 + size("mean"))
    lines = posexplode(concat(array("mean"), "cov")).alias("offset", "numbers")
    component_lines = components.select(key, first_line.alias("first"), lines).select(
        key, (col("first") + col("offset")).alias("line_no"), "numbers"
    )
    return weight_lines.unionByName(component_lines)


def _sort_report_lines(
    header: DataFrame, labelled: DataFrame, order_by: Sequence[str], *report_keys: str
) -> DataFrame:
    """Sort model lines before points, range-partitioning so a large report spans many tasks."""
    point_lines = labelled.select(
        *report_keys, *order_by, col("features").alias("numbers"), "cluster"
    )
    model_lines = header.select(*report_keys, "line_no", "numbers")
    lines = model_lines.unionByName(point_lines, allowMissingColumns=True)
    sort_keys = [*report_keys, asc_nulls_last("line_no"), *order_by]
    n_partitions = min(estimate_sort_partitions(labelled), MAX_PART_FILES)
    return lines.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def write_report(
    model: Mixture, labelled: DataFrame, order_by: Sequence[str], folder: str
) -> str:
    """Write ``folder/report`` with points sorted by ``order_by`` and return its path."""
    header = build_model_lines(
        to_components(create_model_df(labelled.sparkSession, model)), "model_name"
    )
    lines = _sort_report_lines(header, labelled, order_by)
    return write_text(
        lines, format_line(col("numbers"), col("cluster")), folder, "report"
    )


def write_reports(
    models: DataFrame,
    labelled: DataFrame,
    key: str,
    order_by: Sequence[str],
    folder: str,
) -> str:
    """Write ``folder/reports/report=<name>`` for each key; return the parent path.

    The name is the key's SHA-256, which every file system accepts and tells apart. The table
    ``folder/report_index`` gives the ``report`` name of each key.
    """
    key_hash = sha2(col(key).cast("string"), 256)
    overwrite_table(
        models.select(key, key_hash.alias("report")), folder, "report_index"
    )
    header = build_model_lines(to_components(models), key).withColumn(
        "report", key_hash
    )
    lines = _sort_report_lines(
        header, labelled.withColumn("report", key_hash), order_by, "report"
    )
    text = format_line(col("numbers"), col("cluster"))
    return write_text(lines, text, folder, "reports", "report")


def read_report(spark: SparkSession, path: str, k: int, dim: int) -> DataFrame:
    """Parse ``write_report`` output into ``line_no``, ``kind``, ``numbers`` and ``cluster``.

    ``kind`` is ``weights``, ``mean``, ``cov`` or ``point``. Only points have a ``cluster``.
    """
    line_no = col("line_no")
    is_point = line_no > 1 + k * (1 + dim)
    kind = (
        when(is_point, "point")
        .when(line_no == 1, "weights")
        .when(line_no.isin(*range(2, 2 + k * (1 + dim), 1 + dim)), "mean")
        .otherwise("cov")
    )
    fields = col("fields")
    lines = number_lines(scan_lines(spark, path))
    parsed = with_computed_once(
        lines, fields=split("line_text", ",").cast("array<double>")
    )
    return parsed.select(
        line_no,
        kind.alias("kind"),
        when(is_point, F.slice(fields, 1, dim)).otherwise(fields).alias("numbers"),
        when(is_point, fields[dim].cast("int")).alias("cluster"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a folder of single-file reports, with filenames as ``report_id``."""
    lines = scan_lines(spark, path).withColumn(
        "report_id", extract_file_name("file_path")
    )
    return number_lines(lines, per_file=True).select(
        "report_id", "line_no", "line_text"
    )


def _last_model_line() -> Column:
    return 1 + col("k").cast("bigint") * (1 + col("d"))


def read_models(lines: DataFrame) -> DataFrame:
    """Parse one model per report from rows of ``report_id``, ``line_no`` and ``line_text``.

    ``sound`` is true if every model line is present with the expected number of finite values.
    Otherwise ``k``, ``d`` and the model parameters are null. Input rows are deduplicated.
    """
    line_no = col("line_no")

    def count_fields(target_line: int) -> Column:
        return F.max(
            when(
                line_no == target_line, array_size(parse_csv_numbers(col("line_text")))
            )
        )

    # Read text for the first two lines only. Union the IDs to keep reports missing both lines.
    report_ids = lines.select("report_id")
    first_lines = lines.filter(line_no <= 2).unionByName(
        report_ids, allowMissingColumns=True
    )
    shapes = LookupTable(
        first_lines.groupBy("report_id").agg(
            count_fields(1).alias("k"), count_fields(2).alias("d")
        ),
        ["report_id"],
    )
    # Filter to the longest model's line range to keep most point lines out of the join.
    max_model_line = shapes.table.agg(F.max(_last_model_line())).scalar()
    candidate_lines = shapes.attach_to(
        lines.filter(line_no <= max_model_line).distinct(), "line_no"
    )
    header = candidate_lines.filter(line_no.between(1, _last_model_line()))
    parsed_headers = (
        with_computed_once(header, numbers=parse_csv_numbers(col("line_text")))
        .filter(
            is_valid_vector("numbers", when(line_no == 1, col("k")).otherwise(col("d")))
        )
        .groupBy("report_id")
        .agg(collect_in_order("line_no", "numbers").alias("found"))
    )
    is_valid = coalesce(array_size("found") == _last_model_line(), lit(False))
    per_component_sql = "transform(sequence(0, k - 1), c -> {})"
    columns = {
        "k": "k",
        "d": "d",
        "weights": "found[0]",
        "means": per_component_sql.format("found[1 + c * (1 + d)]"),
        "covs": per_component_sql.format("slice(found, 3 + c * (1 + d), d)"),
    }
    return shapes.table.join(parsed_headers, "report_id", "left").select(
        "report_id",
        is_valid.alias("sound"),
        *(when(is_valid, expr(sql)).alias(name) for name, sql in columns.items()),
    )


def read_points(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Parse deduplicated point lines, joined to valid ``reports`` with ``k`` and ``d`` columns.

    ``features`` and ``label`` are null unless the line has ``d`` finite values and a valid cluster.
    """
    distinct_lines = lines.select("report_id", "line_no", "line_text").distinct()
    numbers = parse_csv_numbers(col("line_text"), last=INTEGER_PATTERN)
    label = get("numbers", col("d"))
    is_point = (
        is_valid_vector("numbers", col("d") + 1) & (label >= 0) & (label < col("k"))
    )
    joined = LookupTable(reports, ["report_id"]).attach_to(distinct_lines, "line_no")
    point_lines = joined.filter(col("line_no") > _last_model_line())
    point_columns = {
        "features": when(is_point, F.slice("numbers", 1, col("d"))),
        "label": when(is_point, label.try_cast("int")),
    }
    return (
        with_computed_once(point_lines, numbers=numbers)
        .withColumns(point_columns)
        .drop("numbers")
    )
