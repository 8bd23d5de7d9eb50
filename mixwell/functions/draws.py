"""Deterministic pseudorandom numbers generated by hashing a seed and a row's key columns.

Unlike ``rand``, the values are stable across repartitioning and task retries.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def random_sort_key(seed: int | Column, *key_columns: Column | str) -> Column:
    """Return a 64-bit hash for sorting rows in pseudorandom order."""
    return xxhash64(lit(seed).cast("bigint"), *key_columns)


def uniform(seed: int | Column, *key_columns: Column | str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (
        shiftrightunsigned(random_sort_key(seed, *key_columns), 12) + 0.5
    ) * 2.0**-52


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
