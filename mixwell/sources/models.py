"""Read and write models, and convert between three table layouts.

A *model table* has one row per mixture, with ``weights``, ``means`` and ``covs``. A *component
table* has one row per component, with ``weight``, ``mean`` and ``cov``. A *cell table* has one row
per component and feature pair, with scalar ``weight``, ``mean_i`` and ``cov_ij`` columns.
Other columns, such as a model's optional eigenvalue ``cutoff``, are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode

from mixwell.model import MIXTURE_SCHEMA, PARAMETERS, Mixture
from mixwell.operators.em import Fit, FitError
from mixwell.sources.tables import (
    POINT_DIM,
    create_small_df,
    overwrite_table,
    table_path,
)

MODEL_SCHEMA = f"model_name string, {MIXTURE_SCHEMA}"
CELL_COLUMNS = ("component", "i", "j", "weight", "mean_i", "cov_ij")

# Named models are collected to the driver and applied to every row. Use a join for per-key models.
MAX_NAMED_MODELS = 10_000


def load_models(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> dict[str, Mixture]:
    """Load the named models from a model table in the requested order, or all by default."""
    models_df = spark.read.schema(MODEL_SCHEMA).parquet(path)
    if names is not None:
        models_df = models_df.filter(col("model_name").isin(*names))
    rows = models_df.coalesce(1).take(MAX_NAMED_MODELS + 1)
    if len(rows) > MAX_NAMED_MODELS:
        raise ValueError(f"{path} holds more than {MAX_NAMED_MODELS} models")
    rows_by_name = {row["model_name"]: row for row in rows}
    if missing := set(names or ()) - rows_by_name.keys():
        raise LookupError(f"{path} has no model named {', '.join(sorted(missing))}")
    return {
        name: Mixture.from_row(rows_by_name[name]).validated()
        for name in names or sorted(rows_by_name)
    }


def load_model(spark: SparkSession, path: str, name: str = "fitted") -> Mixture:
    """Load one model from a model table."""
    return load_models(spark, path, [name])[name]


def load_saved_models(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, Mixture]:
    """Load the named models from the ``mixture_models`` table, or all by default."""
    return load_models(spark, table_path(data_dir, "mixture_models"), names or None)


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str = "current"
) -> Mixture:
    """Load one model from the ``mixture_models`` table."""
    return load_saved_models(spark, data_dir, name)[name]


def load_initial_model(
    spark: SparkSession, data_dir: str, name: str, dim: int = POINT_DIM
) -> Mixture:
    """Load an initial model and check that its dimension matches the data."""
    model = load_saved_model(spark, data_dir, name)
    if model.dim != dim:
        raise FitError(
            f"model {name!r} has {model.dim} features, but the points have {dim}"
        )
    return model


def create_model_df(
    spark: SparkSession, model: Mixture, name: str = "fitted"
) -> DataFrame:
    """Create a single-row model table."""
    return create_small_df(spark, [model.as_row() | {"model_name": name}], MODEL_SCHEMA)


def save_model(
    spark: SparkSession, model: Mixture, folder: str, **metadata: object
) -> DataFrame:
    """Write ``folder/model`` for ``load_model``, with ``metadata`` columns, and read it back."""
    columns = [lit(value).alias(name) for name, value in metadata.items()]
    return overwrite_table(
        create_model_df(spark, model).select("*", *columns), folder, "model"
    )


def save_fit(
    spark: SparkSession, fit: Fit, folder: str, **metadata: object
) -> DataFrame:
    """Call ``save_model`` with the fit's ``n_points``, ``iterations`` and ``log_likelihood``."""
    return save_model(
        spark,
        fit.model,
        folder,
        n_points=lit(fit.n_points).cast("bigint"),
        iterations=fit.iterations,
        log_likelihood=fit.log_likelihood,
        **metadata,
    )


def to_components(models: DataFrame) -> DataFrame:
    """Explode a model table into one row per component."""
    component = col("component")
    return (
        models.select("*", posexplode("weights").alias("component", "weight"))
        .withColumns({"mean": col("means")[component], "cov": col("covs")[component]})
        .drop(*PARAMETERS)
    )


def explode_matrix(df: DataFrame, matrix_col: str) -> DataFrame:
    """Explode a matrix column into one row per entry, with ``i``, ``j`` and ``<matrix_col>_ij``."""
    return (
        df.select("*", posexplode(matrix_col).alias("i", "_line"))
        .select("*", posexplode("_line").alias("j", f"{matrix_col}_ij"))
        .drop(matrix_col, "_line")
    )


def gaussians_to_cells(gaussians: DataFrame) -> DataFrame:
    """Flatten rows with ``mean`` and ``cov`` columns into a cell table."""
    return (
        explode_matrix(gaussians, "cov")
        .withColumn("mean_i", expr("mean[i]"))
        .drop("mean")
    )


def models_to_cells(models: DataFrame) -> DataFrame:
    """Flatten a model table into a cell table."""
    return gaussians_to_cells(to_components(models))
