"""End-to-end clustering jobs: read, initialise from a seed, fit, label and write."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    isnotnull,
    lit,
    nullif,
    posexplode,
    transform,
    when,
)

from mixwell.functions.factors import mixture_terms
from mixwell.functions.kernels import EIGENVALUE_CUTOFF
from mixwell.functions.vectors import entries, literal, with_features
from mixwell.model import PARAMETERS, Mixture
from mixwell.operators.blocks import Blocks
from mixwell.operators.em import (
    OVERFLOWED,
    Em,
    Fit,
    compute_cluster_sizes,
    fit_blocks,
    fit_mixture,
)
from mixwell.operators.grouped_em import fit_groups
from mixwell.operators.joins import LookupTable
from mixwell.operators.preparation import (
    Scaling,
    filter_finite_rows,
    filter_rejected_rows,
    infer_dimension,
    filter_valid_rows,
)
from mixwell.operators.reduction import Projection
from mixwell.operators.sampling import (
    InitialModel,
    sample_initial_models_by_key,
    sample_initial_model,
)
from mixwell.operators.scoring import score, score_with_terms
from mixwell.sources import reports, text
from mixwell.sources.models import (
    CELL_COLUMNS,
    models_to_cells,
    save_fit,
    load_initial_model,
    to_components,
)
from mixwell.sources.tables import (
    EMBEDDING_DIM,
    POINT_DIM,
    WIDE_DIM,
    read_table,
    overwrite_table,
    read_valid_wide_points,
)
from mixwell.workspace import cached, resolve_output_folder, pin

log = logging.getLogger(__name__)

# Entries of a 64-dimensional unit vector have a standard deviation of about 1/8, but the initial
# identity covariance assumes 1.
EMBEDDING_SCALE = 8.0
LINE_ITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def _array_index_of(values: Column, column_name: str) -> Column:
    """Return the zero-based index of a column's value in an array, or null if it is absent."""
    return nullif(array_position(values, col(column_name)), lit(0)).cast("int") - 1


def _lookup_by_component(values: Sequence[int]) -> Column:
    return lit(list(values)).cast("array<bigint>")[col("component")]


class TextClusteringResult(NamedTuple):
    """Result of ``cluster_text_files``, including the model table read back from storage."""

    start: Mixture
    fit: Fit
    model: DataFrame
    report_path: str

    def read_report(self) -> DataFrame:
        """Read the saved report as one row per line.

        Every row has ``line_no`` and ``kind``. Model lines have their values in ``m0`` onward.
        Point lines have theirs in ``x0`` onward, plus a ``cluster``. ``start_of`` gives the
        component index on the first point line matching each initial mean.
        """
        k, dim = self.start.means.shape
        report = reports.read_report(self.model.sparkSession, self.report_path, k, dim)
        is_point = col("kind") == "point"
        numbers = col("numbers")
        matching_lines = [
            when(numbers == literal(mean), col("line_no")) for mean in self.start.means
        ]
        initial_mean_lines = (
            report.filter(is_point).agg(array(*map(F.min, matching_lines))).scalar()
        )
        return report.select(
            "line_no",
            "kind",
            *entries(when(~is_point, numbers), max(k, dim), "m"),
            *entries(when(is_point, numbers), dim, "x"),
            "cluster",
            _array_index_of(initial_mean_lines, "line_no").alias("start_of"),
        )


def cluster_text_files(
    spark: SparkSession,
    path: str,
    k: int,
    output: str | None = None,
    order: float = 6,
    seed: int = 1,
    *,
    dim: int | None = None,
    reg: float = 0.0,
    cutoff: float = EIGENVALUE_CUTOFF,
    separator: str | None = None,
) -> TextClusteringResult:
    """Fit ``k`` components to the vectors in a text file or folder, and write one report.

    Writes ``report``, ``model`` and the ``rejected`` lines under ``output``. ``dim`` defaults to
    the most common vector length. Labels come from the last E-step.
    """
    folder = resolve_output_folder(spark, output)
    lines = text.scan_lines(spark, path)
    dim = dim or infer_dimension(text.parse_vectors(lines, separator=separator))
    with cached(text.parse_vectors(lines, dim, separator)) as parsed:
        overwrite_table(text.filter_rejected_lines(parsed), folder, "rejected")
        points = text.filter_accepted_lines(parsed)
        initial_model = sample_initial_model(points, dim, k, seed).model
        fit = fit_mixture(
            points, initial_model, Em(order=order, reg=reg), cutoff=cutoff
        )
        labelled = score(points, fit.previous, "cluster")
        report_path = reports.write_report(
            fit.model, labelled, text.INPUT_ORDER, folder
        )
    log.info(
        "clustered %d points in %d updates: %s",
        fit.n_points,
        fit.iterations,
        report_path,
    )
    return TextClusteringResult(
        initial_model, fit, save_fit(spark, fit, folder), report_path
    )


class ClusteringResult(NamedTuple):
    """Result of ``cluster_points``, including the three output tables read back from storage."""

    start: InitialModel
    fit: Fit
    sizes: list[int]
    model: DataFrame
    assignments: DataFrame
    rejected: DataFrame


def cluster_points(
    table: DataFrame,
    k: int,
    output: str | None = None,
    order: float = 6,
    seed: int = 1,
    *,
    dim: int | None = None,
    row_id: str | None = None,
    reg: float = 0.0,
    cutoff: float = EIGENVALUE_CUTOFF,
    features: str = "features",
) -> ClusteringResult:
    """Fit ``k`` components to a table's ``features`` and label its rows from the last E-step.

    Writes the ``model``, ``assignments`` and ``rejected`` tables under ``output``. ``dim`` defaults
    to the most common vector length. ``features`` names an array or scalar numeric column.
    """
    spark = table.sparkSession
    table = with_features(table, features)
    folder = resolve_output_folder(spark, output)
    dim = dim or infer_dimension(table)
    points = filter_valid_rows(table, dim)
    rejected = overwrite_table(filter_rejected_rows(table, dim), folder, "rejected")
    initial = sample_initial_model(points, dim, k, seed, row_id)
    with Blocks(points, dim).cached() as blocks:
        fit = fit_blocks(
            blocks, initial.model.with_cutoff(cutoff), Em(order=order, reg=reg)
        )
        sizes = compute_cluster_sizes(blocks, fit.previous)
    assignments = overwrite_table(
        score(points, fit.previous, "cluster"), folder, "assignments"
    )
    log.info(
        "clustered %d points in %d updates: %s", fit.n_points, fit.iterations, folder
    )
    return ClusteringResult(
        initial, fit, sizes, save_fit(spark, fit, folder), assignments, rejected
    )


def cluster_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    order: float = 6,
    seed: int = 1,
) -> DataFrame:
    """Cluster ``points`` and return the model with each cluster's size and initial point ID."""
    table = read_table(spark, data_dir, "points")
    result = cluster_points(
        table, k, output, order, seed, dim=POINT_DIM, row_id="point_id"
    )
    return models_to_cells(result.model).select(
        *CELL_COLUMNS,
        _lookup_by_component(result.start.point_ids).alias("start_point_id"),
        _lookup_by_component(result.sizes).alias("n_assigned"),
        "iterations",
        "log_likelihood",
        col("n_points").alias("n_valid"),
        lit(result.rejected.count()).cast("bigint").alias("n_rejected"),
    )


def cluster_files_separately(
    lines: DataFrame,
    k: int,
    dim: int,
    em: Em,
    output: str | None = None,
    seed: int = 1,
    *,
    cutoff: float = EIGENVALUE_CUTOFF,
    separator: str | None = None,
) -> DataFrame:
    """Fit a separate model and write a report for each file in ``lines``.

    ``lines`` must have ``line_id``, ``file_name`` and ``line_text`` columns. Writes ``reports``,
    ``report_index``, ``assignments`` and the ``rejected`` lines under ``output``.

    Returns each valid line with its file's ``n_points`` and ``iterations``, its ``cluster`` from
    the last E-step, and ``start_of``. If a file cannot be fitted, no report is written for it and
    the last three columns are null.
    """
    folder = resolve_output_folder(lines.sparkSession, output)
    with cached(text.parse_vectors(lines, dim, separator)) as parsed:
        overwrite_table(text.filter_rejected_lines(parsed), folder, "rejected")
        points = text.filter_accepted_lines(parsed)
        initial_models = pin(
            sample_initial_models_by_key(points, "file_name", k, "line_id", seed)
        )
        fits = fit_groups(
            points, initial_models, em, key="file_name", row_id="line_id", cutoff=cutoff
        )
        fits = pin(fits.filter(col("status") != OVERFLOWED))
        fit_results = (
            fits.select("file_name", "iterations", "previous.*")
            .select("file_name", "iterations", mixture_terms(cutoff).alias("terms"))
            .join(initial_models.select("file_name", "start_ids"), "file_name")
        )
        point_counts = points.groupBy("file_name").agg(count("*").alias("n_points"))
        file_lookup = LookupTable(
            point_counts.join(fit_results, "file_name", "left"), ["file_name"]
        )
        scored = score_with_terms(
            file_lookup.attach_to(points, "line_id"), "cluster", dim=dim
        )
        assignments = scored.withColumn(
            "start_of", _array_index_of(col("start_ids"), "line_id")
        )
        labelled = overwrite_table(assignments.drop("start_ids"), folder, "assignments")
    models = fits.select("file_name", *PARAMETERS)
    assigned_lines = labelled.filter(isnotnull("cluster"))
    reports.write_reports(models, assigned_lines, "file_name", ["line_id"], folder)
    return labelled.select(
        "line_id", "file_name", "n_points", "iterations", "cluster", "start_of"
    )


def cluster_each_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a separate three-component mixture to each file in ``vector_lines``."""
    lines = read_table(spark, data_dir, "vector_lines")
    return cluster_files_separately(
        lines, 3, POINT_DIM, Em(max_iter=100, reg=1e-6), output
    )


def cluster_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster embeddings using a regularised three-component mixture with seeded initialisation."""
    table = read_table(spark, data_dir, "embeddings").withColumnRenamed(
        "embedding", "features"
    )
    scaled = transform("features", lambda x: x.cast("double") * EMBEDDING_SCALE)
    points = filter_valid_rows(table, EMBEDDING_DIM).select(
        "vec_id", scaled.alias("features")
    )
    initial = sample_initial_model(points, EMBEDDING_DIM, 3, row_id="vec_id")
    fit = fit_mixture(points, initial.model, Em(order=3, max_iter=20, reg=0.01))
    save_fit(spark, fit, resolve_output_folder(spark, output))
    start_of = _array_index_of(lit(initial.point_ids), "vec_id").alias("start_of")
    scored = score(points, fit.model, "cluster", "log_density")
    return scored.select("vec_id", "cluster", "log_density", start_of)


def reduce_and_cluster(
    spark: SparkSession, data_dir: str, output: str | None = None, n_axes: int = 8
) -> DataFrame:
    """Cluster ``wide_points`` after PCA and report each row's squared reconstruction error.

    Writes ``assignments`` and the ``model``, including its ``Projection``, under ``output``.
    """
    folder = resolve_output_folder(spark, output)
    points = read_valid_wide_points(spark, data_dir)
    projection = Projection.principal(points, WIDE_DIM, n_axes)
    initial_means = projection.of(
        load_initial_model(spark, data_dir, "wide_start", WIDE_DIM).means
    )
    with cached(projection.apply(points)) as reduced:
        fit = fit_mixture(
            reduced, Mixture.around(initial_means), Em(allow_collapse=True)
        )
        save_fit(spark, fit, folder, **projection.as_columns())
        scored = score(reduced, fit.model, "cluster", "log_density")
        labelled = scored.select("wide_id", "cluster", "log_density", "residual_sq")
        return overwrite_table(labelled, folder, "assignments")


def _fit_with_sizes(
    points: DataFrame, initial_model: Mixture, em: Em
) -> tuple[Fit, Column]:
    """Return a fit and an ``n_assigned`` column of final-model cluster sizes by ``component``."""
    with Blocks(points, initial_model.dim).cached() as blocks:
        fit = fit_blocks(blocks, initial_model, em)
        return fit, _lookup_by_component(
            compute_cluster_sizes(blocks, fit.model)
        ).alias("n_assigned")


def cluster_table_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster ``lineitem`` on standardised measures and summarise the clusters in original units.

    Without scaling, the price variance would push discount and tax below the eigenvalue cutoff.
    """
    line_items = filter_finite_rows(
        read_table(spark, data_dir, "lineitem"), LINE_ITEM_MEASURES
    )
    scaling = Scaling.measure(line_items, LINE_ITEM_MEASURES)
    initial_model = Mixture.around(
        [[z_score] * len(LINE_ITEM_MEASURES) for z_score in (-1, 0, 1)]
    )
    em = Em(order=3, max_iter=20, reg=1e-6)
    fit, n_assigned = _fit_with_sizes(scaling.apply(line_items), initial_model, em)
    model_df = save_fit(
        spark, fit, resolve_output_folder(spark, output), **scaling._asdict()
    )
    features = to_components(model_df).select(
        "*", posexplode("feature_names").alias("i", "feature")
    )
    return features.select(
        "component",
        "feature",
        "weight",
        expr("feature_means[i] + feature_stddevs[i] * mean[i]").alias("mean"),
        expr("feature_stddevs[i] * sqrt(cov[i][i])").alias("stddev"),
        n_assigned,
        "iterations",
    )


def fit_univariate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit three components to ``events.value``, with initial means one standard deviation apart."""
    valid_events = filter_finite_rows(read_table(spark, data_dir, "events"), ["value"])
    _, (mean,), (stddev,) = Scaling.measure(valid_events, ["value"])
    initial_model = Mixture.around([[mean - stddev], [mean], [mean + stddev]])
    points = valid_events.select(array("value").alias("features"))
    fit, n_assigned = _fit_with_sizes(points, initial_model, Em(max_iter=100))
    return to_components(
        save_fit(spark, fit, resolve_output_folder(spark, output))
    ).select(
        "component",
        "weight",
        col("mean")[0].alias("mean"),
        col("cov")[0][0].alias("variance"),
        n_assigned,
        "iterations",
        "log_likelihood",
    )
