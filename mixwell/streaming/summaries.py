"""Running aggregates over a stream. Each batch updates the stored result incrementally."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from mixwell.model import Mixture
from mixwell.operators.gaussians import mean_vector
from mixwell.operators.moments import pool_estimates, reestimate
from mixwell.operators.preparation import filter_valid_rows
from mixwell.operators.scoring import score
from mixwell.sources.models import MODEL_SCHEMA, create_model_df
from mixwell.sources.versioned import VersionedTable
from mixwell.streaming.runner import (
    StreamJob,
    deduplicate_events,
    make_idempotent_writer,
)
from mixwell.workspace import cached


class HourlyClusters(StreamJob):
    """Track event count, late event count and mean log density per cluster and event-time hour.

    An event is late if it was sent over an hour after it was observed. Late events still update
    the hour in which they were observed.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Mixture) -> None:
        super().__init__(spark, folder)
        self.model = model
        schema = (
            "hour_start timestamp_ntz, cluster int, n_events bigint, n_late bigint, "
            "mean_log_density double"
        )
        self.table = VersionedTable(
            spark, f"{folder}/hours", schema, ["hour_start", "cluster"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = filter_valid_rows(stream, self.model.dim).filter(
            isnotnull("observed_at")
        )
        scored = score(events, self.model, "cluster", "log_density").select(
            "event_id",
            window("observed_at", "1 hour").start.alias("hour_start"),
            "cluster",
            expr("sent_at > observed_at + INTERVAL 1 HOUR").alias("late"),
            "log_density",
        )
        hourly_stats = (
            deduplicate_events(scored)
            .groupBy("hour_start", "cluster")
            .agg(
                count("*").alias("n_events"),
                count_if("late").alias("n_late"),
                avg("log_density").alias("mean_log_density"),
            )
        )
        upsert_batch = make_idempotent_writer(self.table, self.table.upsert)
        return hourly_stats.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return self.table.read()


class SourceGaussians(StreamJob):
    """Track the running mean and covariance of each source, for low-dimensional vectors.

    ``covar_pop`` uses central moments, so it is numerically stable for small variances around a
    large mean.
    """

    def __init__(self, spark: SparkSession, folder: str, dim: int) -> None:
        super().__init__(spark, folder)
        self.dim = dim
        schema = (
            "source_id bigint, n_events bigint, mean array<double>, cov array<array<double>>, "
            "last_observed_at timestamp_ntz"
        )
        self.table = VersionedTable(spark, f"{folder}/sources", schema, ["source_id"])

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = deduplicate_events(
            filter_valid_rows(stream, self.dim).filter(isnotnull("source_id"))
        )
        indices = range(self.dim)
        cov_exprs = {
            pair: expr(f"covar_pop(features[{min(pair)}], features[{max(pair)}])")
            for pair in product(indices, repeat=2)
        }
        source_stats = events.groupBy("source_id").agg(
            count("*").alias("n_events"),
            mean_vector(self.dim).alias("mean"),
            array(*(array(*(cov_exprs[i, j] for j in indices)) for i in indices)).alias(
                "cov"
            ),
            F.max("observed_at").alias("last_observed_at"),
        )
        upsert_batch = make_idempotent_writer(self.table, self.table.upsert)
        return source_stats.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return self.table.read()


class ModelRefresher(StreamJob):
    """After each batch, publish a single EM update of a fixed model over all events so far.

    The published weights, means and covariances serve as the running statistics. Each batch's
    estimates are pooled with them, so accuracy does not depend on how far the events are from the
    model.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Mixture) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.table = VersionedTable(
            spark, f"{folder}/model", f"{MODEL_SCHEMA}, n_events bigint"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = deduplicate_events(
            filter_valid_rows(stream, self.model.dim).select("event_id", "features")
        )
        return events.writeStream.foreachBatch(
            make_idempotent_writer(self.table, self._publish)
        )

    def _publish(self, events: DataFrame, version: int) -> None:
        with cached(events):
            updated_model, sums = reestimate(events, self.model)
        n_seen = 0
        if published_row := self.table.read().first() if version else None:
            n_seen = published_row["n_events"]
            updated_model = pool_estimates(
                Mixture.from_row(published_row), n_seen, updated_model, sums.n_points
            )
        model_df = create_model_df(self.spark, updated_model)
        n_events = lit(n_seen + sums.n_points).cast("bigint")
        self.table.replace(model_df.withColumn("n_events", n_events), version)

    def read(self) -> DataFrame:
        return self.table.read()
