"""Import and export vectors, models and assignments between text files and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, posexplode, split

from mixwell.functions.text import format_line
from mixwell.functions.vectors import OK, entries
from mixwell.model import PARAMETERS, Mixture
from mixwell.operators.joins import LookupTable
from mixwell.operators.scoring import score
from mixwell.sources import reports, text
from mixwell.sources.assignments import AssignmentTable
from mixwell.sources.models import load_saved_model, to_components
from mixwell.sources.tables import (
    POINT_DIM,
    read_table,
    overwrite_table,
    read_valid_points,
)
from mixwell.workspace import cached, resolve_output_folder, ensure_parallelism


def read_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse ``vector_lines`` into ``vectors`` and ``rejected`` tables, and return their union."""
    folder = resolve_output_folder(spark, output)
    lines = read_table(spark, data_dir, "vector_lines")
    with cached(text.parse_vectors(lines, POINT_DIM)) as parsed:
        vectors = overwrite_table(text.filter_accepted_lines(parsed), folder, "vectors")
        rejected = overwrite_table(
            text.filter_rejected_lines(parsed), folder, "rejected"
        )
    all_lines = vectors.withColumn("status", lit(OK)).unionByName(
        rejected, allowMissingColumns=True
    )
    return all_lines.select(
        "line_id",
        "file_name",
        "status",
        "n_fields",
        *entries("features", POINT_DIM, "x"),
    )


def detect_file_formats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each file in ``vector_lines`` using its inferred separator and dimension.

    Writes ``formats``, ``vectors`` and the ``rejected`` lines with their text under ``output``.
    """
    folder = resolve_output_folder(spark, output)
    lines = ensure_parallelism(read_table(spark, data_dir, "vector_lines"), "line_id")
    formats = overwrite_table(text.detect_formats(lines), folder, "formats")
    chosen_formats = formats.filter("is_chosen").select("file_name", "separator", "dim")
    format_lookup = LookupTable(chosen_formats, ["file_name"])
    lines_with_format = format_lookup.attach_to(lines, "line_id", "left")
    with cached(
        text.parse_vectors(lines_with_format, col("dim"), col("separator"))
    ) as parsed:
        overwrite_table(text.filter_accepted_lines(parsed), folder, "vectors")
        overwrite_table(text.filter_rejected_lines(parsed), folder, "rejected")
    return formats


def label_text_files(
    spark: SparkSession,
    path: str,
    model: Mixture,
    output: str | None = None,
    separator: str | None = None,
) -> DataFrame:
    """Label the vectors in a text file or folder, writing one vector and its cluster per line.

    Writes the ``assignments`` text folder and the ``rejected`` lines under ``output``. Returns the
    assignments read back from storage.
    """
    folder = resolve_output_folder(spark, output)
    with cached(
        text.parse_vectors(text.scan_lines(spark, path), model.dim, separator)
    ) as parsed:
        labelled = score(text.filter_accepted_lines(parsed), model, "cluster")
        assignments = text.read_assignments(
            spark, text.write_assignments(labelled, folder)
        )
        overwrite_table(text.filter_rejected_lines(parsed), folder, "rejected")
    return assignments.select(*entries("features", model.dim, "x"), "cluster")


def export_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and reload a ``report`` of the current model and all valid points, ordered by ID."""
    model = load_saved_model(spark, data_dir)
    labelled = score(read_valid_points(spark, data_dir), model, "cluster")
    path = reports.write_report(
        model, labelled, ["point_id"], resolve_output_folder(spark, output)
    )
    return reports.read_report(spark, path, model.k, model.dim).select(
        "line_no", "kind", *entries("numbers", POINT_DIM, "v"), "cluster"
    )


def save_and_reload_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save ``source_models`` as a ``components`` table and as ``model_text``, then reload the text.

    Each text line is prefixed with tab-delimited model ID and line number fields.
    """
    folder = resolve_output_folder(spark, output)
    models = read_table(spark, data_dir, "source_models").select(
        "model_id", *PARAMETERS
    )
    lines = reports.build_model_lines(
        overwrite_table(to_components(models), folder, "components"), "model_id"
    )
    keyed_line = concat_ws("\t", "model_id", "line_no", format_line(col("numbers")))
    path = text.write_text(lines, keyed_line, folder, "model_text")
    reloaded = spark.read.csv(
        path, "model_id bigint, line_no int, line_text string", sep="\t"
    )
    numbers = split("line_text", ",").cast("array<double>")
    return reloaded.select(
        "model_id", "line_no", posexplode(numbers).alias("field_no", "value")
    )


def upsert_assignments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each valid point's cluster to ``assignments``, then merge ``point_edits`` into it."""
    path = f"{resolve_output_folder(spark, output)}/assignments"
    table = AssignmentTable(spark, path, load_saved_model(spark, data_dir))
    table.load(read_table(spark, data_dir, "points"))
    table.apply_edits(read_table(spark, data_dir, "point_edits"))
    return table.read()
