"""Refit a mixture on bootstrap resamples of a table without materialising them.

In the Poisson bootstrap each point occurs a Poisson(1) number of times, so a resample is as large
as the table on average (Chamandy et al., 2012). The count is derived from a hash of the row and
resample IDs, so all refits share their passes over one cached copy, regardless of partitioning.
"""

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame

from mixwell.functions.draws import splitmix64_mix, uniform
from mixwell.model import Mixture
from mixwell.operators.blocks import Blocks
from mixwell.operators.em import Em, Fit, WeightedEm, fit_blocks, fit_each

# The Poisson(1) CDF at 0, 1, 2, ..., truncated where it rounds to 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])


def resample_counts(random_keys: np.ndarray, resample: int) -> np.ndarray:
    """Return each point's Poisson(1) count in a resample, given its uniform random key."""
    hashes = splitmix64_mix(
        (random_keys * 2.0**52).astype(np.uint64) ^ splitmix64_mix(np.array([resample]))
    )
    return _POISSON_CDF.searchsorted(hashes * 2.0**-64).astype(np.float64)


@dataclass(frozen=True, kw_only=True)
class ResampledEm(WeightedEm):
    """EM on one resample, with weights derived from a column of uniform random keys."""

    resample: int
    weight: str = "ticket"

    def expect(self, log_joint: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, ...]:
        return super().expect(log_joint, resample_counts(tags, self.resample))


def bootstrap(
    points: DataFrame,
    initial_model: Mixture,
    em: Em,
    n_resamples: int,
    row_id: str,
    seed: int = 1,
) -> tuple[Fit, list[Fit]]:
    """Fit all valid points, then refit on each resample. An empty resample keeps the same model."""
    em_configs = [
        ResampledEm(**asdict(em), resample=i) for i in range(1, n_resamples + 1)
    ]
    keyed_points = points.select("features", uniform(seed, row_id).alias("ticket"))
    with Blocks(keyed_points, initial_model.dim, tag="ticket").cached() as blocks:
        fit = fit_blocks(blocks, initial_model, em)
        return fit, fit_each(blocks, [(fit.model, config) for config in em_configs])
