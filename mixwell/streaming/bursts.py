"""Alert on bursts of anomalous vectors from a single source."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from mixwell.model import Mixture
from mixwell.operators.scoring import score
from mixwell.sources.versioned import DELETED, VersionedTable
from mixwell.streaming.runner import (
    StreamJob,
    deduplicate_events,
    make_idempotent_writer,
)
from mixwell.workspace import cached

_SCHEMA = (
    "source_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_events bigint, "
    "min_log_density double, day date"
)


class BurstAlerts(StreamJob):
    """Sessionize each source's anomalies into bursts of events at most ``gap`` apart.

    An event is anomalous if its log density is less than ``below``. Bursts with at least
    ``min_events`` events are alerts, but all bursts are stored, because a late event can extend or
    merge them. A burst is written to every day partition that it spans, so a batch reads only the
    partitions around its events and processes only the bursts within ``gap`` of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Mixture,
        *,
        below: float,
        gap: timedelta,
        min_events: int,
    ) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.below = below
        self.gap = gap
        self.min_events = min_events
        key = ["day", "source_id", "started_at"]
        self.table = VersionedTable(
            spark, f"{folder}/alerts", _SCHEMA, key, partition_by=["day"]
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = stream.filter(isnotnull("source_id") & isnotnull("observed_at"))
        anomalies = (
            score(events, self.model, "log_density")
            .filter(col("log_density") < self.below)
            .select("event_id", "source_id", "observed_at", "log_density")
        )
        merge_batch = make_idempotent_writer(self.table, self._merge)
        return deduplicate_events(anomalies).writeStream.foreachBatch(merge_batch)

    def _merge(self, events: DataFrame, version: int) -> None:
        # Events in one tumbling window of length ``gap`` always share a burst. Pre-aggregating them
        # leaves the window functions one row per source and interval, regardless of event volume.
        time_window = window(
            "observed_at", f"{self.gap // timedelta(microseconds=1)} microseconds"
        )
        intervals = events.groupBy("source_id", time_window).agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            count("*").alias("n_events"),
            F.min("log_density").alias("min_log_density"),
        )
        with cached(intervals.drop("window")) as new_intervals:
            changes = _compute_burst_changes(
                self.chains_near(new_intervals), new_intervals, self.gap
            )
            days = _explode_date_range(col("started_at"), col("ended_at"))
            self.table.upsert(changes.withColumn("day", days), version)

    def chains_near(self, intervals: DataFrame) -> DataFrame:
        """Return the stored bursts within ``gap`` of any of the same source's ``intervals``."""
        since = col("started_at") - lit(self.gap)
        until = col("ended_at") + lit(self.gap)
        search_ranges = intervals.select(
            col("source_id").alias("sender"),
            since.alias("since"),
            until.alias("until"),
            _explode_date_range(since, until).alias("date"),
        )
        days = [
            row["date"] for row in search_ranges.select("date").distinct().collect()
        ]
        join_condition = "source_id = sender AND day = date AND started_at <= until AND ended_at >= since"
        candidates = self.table.read().filter(col("day").isin(days))
        return (
            candidates.join(search_ranges, expr(join_condition), "left_semi")
            .drop("day")
            .distinct()
        )

    def read(self) -> DataFrame:
        unique_bursts = self.table.read().filter(
            col("day") == col("started_at").cast("date")
        )
        return unique_bursts.filter(col("n_events") >= self.min_events).drop("day")


def _explode_date_range(start: Column, end: Column) -> Column:
    return explode(sequence(start.cast("date"), end.cast("date")))


def _compute_burst_changes(
    stored_bursts: DataFrame, new_intervals: DataFrame, gap: timedelta
) -> DataFrame:
    """Return upserts for new or updated bursts, and deletes for stored bursts merged into them."""
    intervals = stored_bursts.withColumn("new", lit(False)).unionByName(
        new_intervals.withColumn("new", lit(True))
    )
    source_window = Window.partitionBy("source_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_window = Window.partitionBy("source_id", "burst")
    return (
        intervals.withColumn("opens", col("started_at") > max_previous_end + lit(gap))
        .withColumn("burst", count_if("opens").over(source_window))
        .select(
            "source_id",
            "started_at",
            "new",
            F.max("ended_at").over(burst_window).alias("ended_at"),
            F.sum("n_events").over(burst_window).alias("n_events"),
            F.min("min_log_density").over(burst_window).alias("min_log_density"),
            (col("started_at") > F.min("started_at").over(burst_window)).alias(DELETED),
            bool_or("new").over(burst_window).alias("touched"),
        )
        .filter(col("touched") & ~(col(DELETED) & col("new")))
        .drop("new", "touched")
        .distinct()
    )
