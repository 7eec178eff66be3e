"""Churn model definitions and DataFrame scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import ModelUnavailableError
from ebbwatch.functions import logistic
from ebbwatch.functions.literals import typed_literal
from ebbwatch.functions.times import utc_now
from ebbwatch.operators.cleaning import is_complete
from ebbwatch.operators.encoding import Encoder

# Model registry names for the classifier and its preprocessing, and the tag key and values for a version's stage.
CLASSIFIER_NAME = "churn_log_reg"
PREPROCESSING_NAME = "feature_engineering"
STAGE_TAG = "stage"
PRODUCTION = "Production"
STAGING = "Staging"


def with_prediction(df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns derived from ``margin``."""
    margin = F.col("margin")
    return df.withColumns(
        {
            "probability": logistic.probability(margin),
            "prediction": logistic.prediction(margin),
        }
    )


def apply_weights(df: DataFrame, width: int | None) -> DataFrame:
    """Score ``features`` with per-row ``intercept`` and ``coefficients``. ``width`` is the vector size, if fixed."""
    margin = F.col("intercept") + logistic.dot("features", "coefficients", width)
    return with_prediction(
        df.withColumn("margin", margin).drop("intercept", "coefficients")
    )


@dataclass(frozen=True)
class Classifier:
    """Logistic regression weights, with one coefficient per feature."""

    intercept: float
    coefficients: tuple[float, ...]

    @classmethod
    def zero(cls, width: int) -> Classifier:
        return cls(0.0, (0.0,) * width)

    @property
    def width(self) -> int:
        return len(self.coefficients)

    def columns(self) -> dict[str, Column]:
        return {
            "intercept": F.lit(self.intercept),
            "coefficients": typed_literal(self.coefficients, "array<double>"),
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction``. Assumes ``features`` has the expected width."""
        return apply_weights(df.withColumns(self.columns()), self.width)

    def score_stored(self, df: DataFrame) -> DataFrame:
        """Score an externally written feature table, failing the job if any vector has the wrong width."""
        width = F.array_size("features")
        error_message = F.format_string(
            f"the model expects {self.width} slots, but a vector has %d", width
        )
        validated_features = F.when(
            width != self.width, F.raise_error(error_message)
        ).otherwise(F.col("features"))
        return self.score(df.withColumn("features", validated_features))


@dataclass(frozen=True)
class Model:
    """A registered model version. Preprocessing is registered without a classifier, and a classifier
    trained on external feature tables has no encoder."""

    name: str
    version: int
    classifier: Classifier | None = None
    encoder: Encoder | None = None

    def require_encoder(self) -> Encoder:
        if self.encoder is None:
            raise ModelUnavailableError(
                f"{self.name} version {self.version} was saved without its preprocessing"
            )
        return self.encoder

    def score_complete(self, customers: DataFrame) -> DataFrame:
        """Score raw rows that are known to be complete, keeping unseen categories and counting them in ``n_unseen``."""
        encoder = self.require_encoder()
        return with_prediction(
            encoder.weigh(
                encoder.index(customers).withColumns(self.classifier.columns())
            )
        )

    def score_customers(self, customers: DataFrame) -> DataFrame:
        """Score raw rows. Incomplete rows are kept, with nulls in the added columns."""
        flagged = customers.withColumn(
            "_complete", is_complete(customers, self.require_encoder().spec)
        )
        masks = {
            name: F.expr(f"if(_complete, {name}, null)")
            for name in ("margin", "n_unseen")
        }
        return with_prediction(
            self.score_complete(flagged).withColumns(masks).drop("_complete")
        )

    def stamp(self) -> dict[str, Column]:
        """Return audit columns with the Production model's version, its stage and the scoring timestamp."""
        version = F.lit(self.version).cast("bigint")
        return {
            "model_version": version,
            "model_stage": F.lit(PRODUCTION),
            "scored_at": utc_now(),
        }
