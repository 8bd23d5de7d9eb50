"""Import, audit and refit archived reports, each with its own number of components and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from mixwell.functions.factors import mixture_terms
from mixwell.operators.em import Em
from mixwell.operators.grouped_em import fit_groups
from mixwell.operators.scoring import score_with_terms
from mixwell.sources import reports
from mixwell.sources.models import CELL_COLUMNS, models_to_cells
from mixwell.sources.tables import read_table, overwrite_table
from mixwell.workspace import cached, resolve_output_folder, pin


def import_report_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse report models into the ``models`` table, writing invalid report ids to ``rejected``."""
    folder = resolve_output_folder(spark, output)
    parsed = pin(reports.read_models(read_table(spark, data_dir, "report_lines")))
    overwrite_table(
        parsed.filter(~col("sound")).select("report_id"), folder, "rejected"
    )
    models = overwrite_table(parsed.filter("sound").drop("sound"), folder, "models")
    return models_to_cells(models).select("report_id", *CELL_COLUMNS)


def audit_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every report in ``report_lines`` against its own model."""
    return audit_reports(read_table(spark, data_dir, "report_lines"))


def audit_reports(lines: DataFrame) -> DataFrame:
    """Rescore each report's points under its model, counting bad lines and label mismatches."""
    parsed = pin(reports.read_models(lines))
    models = parsed.filter("sound").select(
        "report_id", "k", "d", mixture_terms().alias("terms")
    )
    scored = score_with_terms(
        reports.read_points(lines, models), "cluster", "log_density"
    )
    metrics = {
        "n_points": count("label"),
        "n_bad_lines": count_if(isnull("label")),
        "n_mismatched": count_if(col("label") != col("cluster")),
        "log_likelihood": F.sum("log_density"),
    }
    totals = scored.groupBy("report_id").agg(
        *(m.alias(name) for name, m in metrics.items())
    )
    metric_cols = (
        when(col("sound"), coalesce(name, lit(0))).alias(name) for name in metrics
    )
    return parsed.join(totals, "report_id", "left").select(
        "report_id", "sound", "k", "d", *metric_cols
    )


def refit_saved_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume EM for every report in ``report_lines``, with light regularisation."""
    em = Em(max_iter=50, reg=0.01, min_count=1e-9)
    return refit_reports(read_table(spark, data_dir, "report_lines"), em, output)


def refit_reports(lines: DataFrame, em: Em, output: str | None = None) -> DataFrame:
    """Resume EM for each valid report on its own points, writing the new fits to ``models``."""
    folder = resolve_output_folder(lines.sparkSession, output)
    models = pin(reports.read_models(lines).filter("sound"))
    parsed = reports.read_points(lines, models.select("report_id", "k", "d"))
    with cached(parsed.select("report_id", "line_no", "features").dropna()) as points:
        fits = fit_groups(points, models, em, key="report_id", row_id="line_no")
        saved_fits = overwrite_table(fits.drop("previous"), folder, "models")
    return saved_fits.select(
        "report_id",
        "n_points",
        "iterations",
        col("log_likelihoods")[0].alias("start_log_likelihood"),
        "log_likelihood",
    )
