"""Streaming jobs over ``point_feed``.

Each job processes all available files and then stops. When rerun with the same ``output``, it
resumes from its checkpoint and processes only new files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from mixwell.plans.monitoring import ANOMALOUS_LOG_DENSITY
from mixwell.sources.models import (
    CELL_COLUMNS,
    models_to_cells,
    load_saved_model,
    gaussians_to_cells,
)
from mixwell.sources.tables import POINT_DIM, table_path
from mixwell.streaming.bursts import BurstAlerts
from mixwell.streaming.labelling import EventLabeller
from mixwell.streaming.online_em import OnlineMixture
from mixwell.streaming.runner import read_event_stream
from mixwell.streaming.summaries import HourlyClusters, ModelRefresher, SourceGaussians
from mixwell.workspace import resolve_output_folder


def _read_point_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_stream(spark, table_path(data_dir, "point_feed"))


def stream_label_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each valid event exactly once, and quarantine the invalid ones."""
    job = EventLabeller(
        spark, resolve_output_folder(spark, output), load_saved_model(spark, data_dir)
    )
    labelled = job.catch_up(_read_point_feed(spark, data_dir))
    return labelled.select(
        "event_id", "source_id", "observed_at", "cluster", "log_density"
    )


def stream_cluster_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly cluster sizes and fit quality, updating windows when late events arrive."""
    job = HourlyClusters(
        spark, resolve_output_folder(spark, output), load_saved_model(spark, data_dir)
    )
    return job.catch_up(_read_point_feed(spark, data_dir))


def stream_em_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally compute one EM update of the current model over all events, without rescans."""
    job = ModelRefresher(
        spark, resolve_output_folder(spark, output), load_saved_model(spark, data_dir)
    )
    return models_to_cells(job.catch_up(_read_point_feed(spark, data_dir))).select(
        *CELL_COLUMNS, "n_events"
    )


def stream_source_gaussians(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running mean and covariance for each source."""
    job = SourceGaussians(spark, resolve_output_folder(spark, output), POINT_DIM)
    return gaussians_to_cells(job.catch_up(_read_point_feed(spark, data_dir))).select(
        "source_id", "i", "j", "n_events", "mean_i", "cov_ij", "last_observed_at"
    )


def stream_anomaly_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a source sends three or more anomalous events with gaps of at most ten minutes."""
    job = BurstAlerts(
        spark,
        resolve_output_folder(spark, output),
        load_saved_model(spark, data_dir),
        below=ANOMALOUS_LOG_DENSITY,
        gap=timedelta(minutes=10),
        min_events=3,
    )
    return job.catch_up(_read_point_feed(spark, data_dir))


def stream_online_em(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a mixture from the saved initial model in a single pass over the events."""
    job = OnlineMixture(
        spark,
        resolve_output_folder(spark, output),
        load_saved_model(spark, data_dir, "start"),
    )
    return models_to_cells(job.catch_up(_read_point_feed(spark, data_dir))).select(
        *CELL_COLUMNS, "n_events"
    )
