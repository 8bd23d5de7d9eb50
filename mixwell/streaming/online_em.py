"""Fit a mixture in one pass over a stream using online EM (Cappé and Moulines, 2009)."""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from mixwell.functions.draws import uniform
from mixwell.model import Mixture
from mixwell.operators.blocks import Blocks
from mixwell.operators.em import Em, Sums
from mixwell.operators.preparation import filter_valid_rows
from mixwell.sources.models import MODEL_SCHEMA, create_model_df
from mixwell.sources.versioned import VersionedTable
from mixwell.streaming.runner import (
    StreamJob,
    deduplicate_events,
    make_idempotent_writer,
)

# Pseudo-count of events for the initial model, which keeps every weight and variance positive.
PRIOR_EVENTS = 4
# Every batch is randomly split into this many mini-batches, regardless of its size.
STEPS_PER_BATCH = 4

_EM = Em(reg=1e-9)


class OnlineMixture(StreamJob):
    """Update a mixture with each batch and publish it as a new version.

    Every event gets exactly one E-step. Each batch is processed as a sequence of mini-batches, so
    most events are scored by a model that has already been updated with part of their batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, start: Mixture, seed: int = 1
    ) -> None:
        super().__init__(spark, folder)
        self.first_model = start
        self.seed = seed
        self.table = VersionedTable(
            spark, f"{folder}/model", f"{MODEL_SCHEMA}, n_events bigint"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        events = filter_valid_rows(stream, self.first_model.dim).select(
            "event_id", "features"
        )
        fit_batch = make_idempotent_writer(self.table, self._learn)
        return deduplicate_events(events).writeStream.foreachBatch(fit_batch)

    def _learn(self, events: DataFrame, version: int) -> None:
        published_row = self.table.read().first() if version else None
        model, n_seen = self.first_model, 0
        if published_row:
            model = Mixture.from_row(published_row)
            n_seen = published_row["n_events"]
        tagged_events = events.withColumn("turn", uniform(self.seed, "event_id"))
        with Blocks(tagged_events, model.dim, tag="turn").cached() as blocks:
            for tag_range in pairwise(np.linspace(0, 1, STEPS_PER_BATCH + 1)):
                sums = Sums(
                    *blocks.sum(
                        partial(_compute_minibatch_sums, model, tag_range), model.k
                    )
                )
                if sums.n_points:
                    model, n_seen = _update_incrementally(
                        model, n_seen, sums
                    ), n_seen + int(sums.n_points)
        model_df = create_model_df(self.spark, model).withColumn(
            "n_events", lit(n_seen).cast("bigint")
        )
        self.table.replace(model_df, version)

    def read(self) -> DataFrame:
        return self.table.read()


def _compute_minibatch_sums(
    model: Mixture, turns: tuple[float, float], x: np.ndarray, tags: np.ndarray
) -> Sums:
    """Run the E-step on the events whose tag falls in the half-open range ``turns``."""
    mask = (turns[0] <= tags) & (tags < turns[1])
    return _EM.sums(model, model.means, x.compress(mask, axis=1), tags[mask])


def _update_incrementally(model: Mixture, n_seen: int, new_sums: Sums) -> Mixture:
    """Update the model with new sufficient statistics, weighting all events so far equally."""
    prior_counts = (PRIOR_EVENTS + n_seen) * model.weights
    counts = prior_counts + new_sums.counts
    second_moments = prior_counts[:, None, None] * model.covs + new_sums.second
    return _EM.update(
        model,
        model.means,
        Sums(counts.sum(), np.nan, counts, new_sums.first, second_moments),
    )
