"""Fit one mixture per group directly from a table's numeric columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from mixwell.functions.factors import get_cutoff_column, mixture_ranks
from mixwell.functions.kernels import EIGENVALUE_CUTOFF
from mixwell.operators.em import Em
from mixwell.operators.grouped_em import fit_groups
from mixwell.operators.keyed_models import score_by_model, init_spaced_models
from mixwell.operators.preparation import filter_valid_rows
from mixwell.sources.models import to_components
from mixwell.sources.tables import read_table, overwrite_table, table_path
from mixwell.workspace import resolve_output_folder

# The default cutoff drops the discount dimension because the price variance is 10^12 times larger.
CUTOFFS = {"default": EIGENVALUE_CUTOFF, "fine": 1e-14}
UNSCALED_MEASURES = ("l_quantity", "l_extendedprice", "l_discount")


def label_numeric_column(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each event's ``value`` to one of three clusters within its ``event_type``.

    A null ``event_type`` forms its own group. Non-finite values are not assigned a cluster. Writes
    ``models`` and the ``labelled`` events, with all their columns, under ``output``.
    """
    folder = resolve_output_folder(spark, output)
    events = spark.read.parquet(table_path(data_dir, "events"))
    keyed_events = events.withColumn("_group", struct("event_type"))
    valid_events = filter_valid_rows(keyed_events, 1, "value")
    initial_models = init_spaced_models(
        valid_events, 1, "_group", (-1, 0, 1), features="value", variance=1.0
    )
    column_args = {"key": "_group", "row_id": "event_id", "features": "value"}
    fits = fit_groups(
        valid_events, initial_models, Em(reg=1e-6, min_count=1e-9), **column_args
    )
    models = overwrite_table(
        fits.select("_group.*", "*").drop("_group", "previous"), folder, "models"
    )
    keyed_models = models.withColumn("_group", struct("event_type"))
    scored = score_by_model(
        keyed_events, keyed_models, "cluster", "log_density", dim=1, **column_args
    )
    return overwrite_table(scored.drop("_group"), folder, "labelled").select(
        "event_id", "event_type", "value", "cluster", "log_density"
    )


def fit_with_cutoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit two components to unscaled line items for each return flag and each of ``CUTOFFS``.

    Writes ``models`` under ``output``. Covariance ranks and cluster sizes are computed from the
    reloaded models, each using its saved cutoff.
    """
    dim = len(UNSCALED_MEASURES)
    line_items = read_table(spark, data_dir, "lineitem").filter(
        isnotnull("l_returnflag")
    )
    vectors = filter_valid_rows(
        line_items.withColumn("features", array(*UNSCALED_MEASURES)), dim
    )
    points = vectors.withColumn("name", explode(lit(list(CUTOFFS)))).select(
        struct("l_returnflag", "name").alias("group"), "l_orderkey", "features"
    )
    cutoff = coalesce(
        *(when(col("group.name") == name, CUTOFFS[name]) for name in CUTOFFS)
    )
    initial_models = init_spaced_models(points, dim, "group", (-1, 1)).withColumn(
        "cutoff", cutoff
    )
    column_args = {"key": "group", "row_id": "l_orderkey"}
    fits = fit_groups(points, initial_models, Em(order=3), **column_args)
    models = overwrite_table(
        fits.drop("previous"), resolve_output_folder(spark, output), "models"
    )
    labelled = score_by_model(points, models, "cluster", dim=dim, **column_args)
    sizes = labelled.groupBy("group", col("cluster").alias("component")).count()
    components = to_components(
        models.withColumn("ranks", mixture_ranks(get_cutoff_column(models)))
    )
    return components.join(sizes, ["group", "component"], "left").select(
        "group.l_returnflag",
        col("group.name").alias("cutoff"),
        "component",
        "weight",
        expr("ranks[component]").alias("rank"),
        coalesce("count", lit(0)).alias("n_assigned"),
        "iterations",
        "log_likelihood",
    )
