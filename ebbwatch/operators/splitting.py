"""Deterministic train/test splits.

``randomSplit`` samples per partition, so its result depends on the file layout and cluster size. These splits
hash a key instead: a row is assigned to the same split in every run, and no sort or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.operators.reshaping import cast_to_string

# Default test set fraction and seed.
TEST_RATIO = 0.3
SEED = 42

_N_BUCKETS = 10_000


def _assign_split(hash_value: Column, test_ratio: float) -> Column:
    if not 0 <= test_ratio <= 1:
        raise InputError(f"the test ratio must lie between 0 and 1, not {test_ratio}")
    return F.when(
        F.pmod(hash_value, F.lit(_N_BUCKETS)) < round(test_ratio * _N_BUCKETS), "test"
    ).otherwise("train")


def _customer_hash(id_column: str, seed: int) -> Column:
    """Hash the seed and customer ID. Uses MD5 so that other systems can reproduce the split."""
    digest = F.md5(
        F.concat(F.lit(f"{seed}:"), F.coalesce(cast_to_string(id_column), F.lit("")))
    )
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_by_customer(
    id_column: str, test_ratio: float = TEST_RATIO, seed: int = SEED
) -> Column:
    """Assign all of a customer's rows to the same split."""
    return _assign_split(_customer_hash(id_column, seed), test_ratio)


def assign_fold_by_customer(id_column: str, n_folds: int, seed: int = SEED) -> Column:
    """Assign all of a customer's rows to the same zero-based fold."""
    return (_customer_hash(id_column, seed) % n_folds).cast("int")


def split_by_row(
    id_column: str, test_ratio: float = TEST_RATIO, seed: int = SEED
) -> Column:
    """Assign each row to a split independently, without stratification."""
    return _assign_split(F.xxhash64(F.lit(seed), id_column), test_ratio)
