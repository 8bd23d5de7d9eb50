"""Checkpoint a fit after every iteration so that a later run can resume it."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from mixwell.model import Mixture
from mixwell.operators.em import (
    FIT_SCHEMA,
    RUNNING,
    Em,
    Fit,
    FitError,
    run_em_iteration,
)
from mixwell.sources.tables import create_small_df
from mixwell.sources.versioned import VersionedTable

_STATE_SCHEMA = f"run int, setup string, {FIT_SCHEMA}"


class ResumableFit:
    """A checkpointed fit. Resuming requires the same points, EM settings and initial model."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._states = VersionedTable(spark, path, _STATE_SCHEMA, retain=None)

    def run(
        self,
        points: DataFrame,
        initial_model: Mixture,
        em: Em,
        halt_after: int | None = None,
    ) -> Fit:
        """Run from the last complete checkpoint until done or at ``halt_after`` iterations."""
        uncached_blocks = em.blocks(points, initial_model.dim)
        signature = repr((em, initial_model.as_row(), uncached_blocks.fingerprint()))
        input_hash = hashlib.sha256(signature.encode()).hexdigest()
        checkpoint = self._states.read().collect()
        if checkpoint and checkpoint[0]["setup"] != input_hash:
            raise FitError(
                "the saved state is of other points, other rules or another start"
            )
        fit = (
            Fit.from_row(checkpoint[0])
            if checkpoint
            else Fit.starting_from(initial_model)
        )
        run_number = checkpoint[0]["run"] + 1 if checkpoint else 1
        if fit.running:
            with uncached_blocks.cached() as blocks:
                while fit.running and (
                    halt_after is None or fit.iterations < halt_after
                ):
                    (fit,) = run_em_iteration(blocks, [(fit, em)])
                    state = [fit.as_row() | {"run": run_number, "setup": input_hash}]
                    self._states.replace(
                        create_small_df(self._spark, state, _STATE_SCHEMA)
                    )
        return fit.or_raise()

    def updates(self) -> DataFrame:
        """Return the model after each update, with its ``iteration`` and ``run`` numbers."""
        running_states = self._states.history().filter(col("status") == RUNNING)
        return running_states.select(
            size("log_likelihoods").alias("iteration"),
            "run",
            "weights",
            "means",
            "covs",
        )
