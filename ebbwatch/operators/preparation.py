"""Label, split and encode raw customer rows for training and evaluation."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC, FeatureSpec
from ebbwatch.errors import InputError, InsufficientDataError
from ebbwatch.functions.literals import quoted
from ebbwatch.operators.cleaning import (
    rejection_reason,
    is_complete,
    is_labelled,
    filter_labelled_rows,
)
from ebbwatch.operators.encoding import Encoder
from ebbwatch.operators.profiles import profile_columns
from ebbwatch.operators.reshaping import cast_to_string, filter_without_pushdown
from ebbwatch.operators.splitting import SEED, TEST_RATIO, split_by_customer
from ebbwatch.runtime import materialize, run_concurrently

UNSEEN_POLICIES = ("skip", "keep", "error")
_UNSEEN_ERROR_MESSAGE = "a test row has a category unseen in training"


@dataclass(frozen=True)
class PreparationConfig:
    """Configuration for a feature build.

    Class 1 is ``positive_label``, or the minority label if that is None. ``unseen`` controls how test rows with
    a category not seen in training are handled: drop the row (skip), encode it as an extra last category
    (keep), or fail the job (error).
    """

    spec: FeatureSpec = CUSTOMER_SPEC
    test_ratio: float = TEST_RATIO
    seed: int = SEED
    positive_label: str | None = None
    unseen: str = "skip"

    def __post_init__(self) -> None:
        if self.unseen not in UNSEEN_POLICIES:
            raise InputError(
                f"unseen must be one of {', '.join(UNSEEN_POLICIES)}, not {self.unseen!r}"
            )
        if self.positive_label not in (None, self.spec.stayed, self.spec.left):
            raise InputError(
                f"the positive label must be {self.spec.stayed!r} or {self.spec.left!r}"
            )

    def _split(self, customers: DataFrame) -> DataFrame:
        return customers.withColumn(
            "split", split_by_customer(self.spec.identifier, self.test_ratio, self.seed)
        )

    def _usable(self, customers: DataFrame) -> DataFrame:
        return self._split(filter_labelled_rows(customers, self.spec))

    def fit(self, customers: DataFrame) -> Encoder:
        """Fit the encoder on the training rows and count labels across both splits, in a single scan.

        Raises ``InsufficientDataError`` if no training row is complete and labelled.
        """
        spec = self.spec
        spec.require(customers.columns)
        training_only = [
            f"if(split = 'train', {quoted(name)}, null) AS {quoted(name)}"
            for name in spec.attributes
        ]
        df = self._usable(customers).selectExpr(
            "split", quoted(spec.label), *training_only
        )
        profile = materialize(
            profile_columns(df, (*spec.categoricals, spec.label, "split"), spec.numeric)
        )
        counts_df = profile.filter(F.col("column_name").isin(spec.label, "split"))
        encoder, counts = run_concurrently(
            customers.sparkSession,
            lambda: Encoder.from_profile(profile, spec),
            lambda: Counter(
                {(row.column_name, row.category): row.n for row in counts_df.collect()}
            ),
        )
        if not counts["split", "train"]:
            raise InsufficientDataError(
                f"no training row is complete and labelled {spec.stayed!r} or {spec.left!r}"
            )
        churn_is_majority = (
            counts[spec.label, spec.left] > counts[spec.label, spec.stayed]
        )
        positive = self.positive_label or (
            spec.stayed if churn_is_majority else spec.left
        )
        return replace(
            encoder,
            labels=(spec.stayed if positive == spec.left else spec.left, positive),
        )

    def sort_out(self, customers: DataFrame, encoder: Encoder) -> DataFrame:
        """Assign every row a ``split``, or a null split and a rejection ``reason``, in a single scan.

        Rows with a split also get a ``features`` vector and a ``positive`` flag that is true for class 1.
        """
        spec, valid = self.spec, F.col("_usable")
        flagged = self._split(customers).withColumn(
            "_usable", is_labelled(spec) & is_complete(customers, spec)
        )
        # Vectors cannot hold nulls, so zero-fill the numerics of invalid rows and restore them after encoding.
        original_numerics = F.struct(F.lit(0), *map(quoted, spec.numeric))
        filled = {
            name: F.when(valid, F.col(quoted(name)).try_cast("double")).otherwise(0.0)
            for name in spec.numeric
        }
        encoded = encoder.vectorize(
            encoder.index(flagged).withColumns(
                {"_numerics": original_numerics, **filled}
            )
        )
        positive = cast_to_string(spec.label) == encoder.labels[1]
        df = encoded.withColumns(
            {"positive": positive}
            | {name: F.col("_numerics")[name] for name in spec.numeric}
        )

        unseen_actions = {
            "skip": "unseen category",
            "keep": None,
            "error": F.raise_error(_UNSEEN_ERROR_MESSAGE),
        }
        invalid_reason = F.coalesce(
            rejection_reason(customers, spec), F.lit(f"invalid {spec.label}")
        )
        reason = F.when(~valid, invalid_reason).when(
            F.expr("split = 'test' AND n_unseen > 0"), unseen_actions[self.unseen]
        )
        masked = [
            F.when(F.isnull("reason"), F.col(name)).alias(name)
            for name in ("split", "features", "positive")
        ]
        return df.withColumn("reason", reason).select(
            *map(quoted, customers.columns), *masked, "n_unseen", "reason"
        )

    def encode(self, customers: DataFrame, encoder: Encoder, split: str) -> DataFrame:
        """Return the encoded rows of the given split."""
        return filter_without_pushdown(
            self.sort_out(customers, encoder), f"split = '{split}'"
        ).drop("reason")

    def dropped(self, customers: DataFrame, encoder: Encoder) -> DataFrame:
        """Return the rejected rows with their original values and a ``reason``."""
        rejected = filter_without_pushdown(
            self.sort_out(customers, encoder), "split IS NULL"
        )
        return rejected.select(*map(quoted, customers.columns), "reason")
