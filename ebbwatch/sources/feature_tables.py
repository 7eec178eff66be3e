"""Feature tables: Parquet tables with an MLlib vector column ``features`` and an optional ``churn`` label."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ebbwatch.errors import InputError
from ebbwatch.sources import files
from ebbwatch.sources.tables import overwrite

LABEL = "churn"


class Provenance(NamedTuple):
    """The ``digest`` of the preprocessing that encoded a table and the ID of the feature run that fitted it, if known.

    Stored as column metadata on ``features``, so it is embedded in every file and deleted along with the data.
    """

    digest: str | None = None
    run_id: int | None = None


def is_feature_table(spark: SparkSession, path: str) -> bool:
    return (
        files.is_parquet_path(spark, path)
        and "features" in spark.read.parquet(path).columns
    )


def read_provenance(spark: SparkSession, path: str) -> Provenance:
    metadata = read_vectors(spark, path).schema["features"].metadata
    return Provenance(*map(metadata.get, Provenance._fields))


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``features`` as vectors, whether stored as MLlib vectors, equivalent structs from other tools, or arrays."""
    df = spark.read.parquet(path)
    if "features" not in df.columns:
        raise InputError(f"{path} is no feature table: it has no features column")
    if isinstance(df.schema["features"].dataType, ArrayType):
        return df.withColumn("features", array_to_vector("features"))
    vector_field = StructField(
        "features", VectorUDT(), metadata=df.schema["features"].metadata
    )
    fields = [
        vector_field if field.name == "features" else field for field in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def vectors_to_arrays(df: DataFrame) -> DataFrame:
    return df.withColumn("features", vector_to_array("features"))


def read_arrays(spark: SparkSession, path: str) -> DataFrame:
    return vectors_to_arrays(read_vectors(spark, path))


def write_vectors(
    df: DataFrame, path: str, provenance: Provenance = Provenance()
) -> DataFrame:
    """Overwrite a feature table with ``df``, whose ``features`` may be vectors or arrays."""
    is_array = isinstance(df.schema["features"].dataType, ArrayType)
    vectors = df.withColumn("features", array_to_vector("features")) if is_array else df
    metadata = {
        name: value for name, value in provenance._asdict().items() if value is not None
    }
    return overwrite(vectors.withMetadata("features", metadata), path)


def labelled(df: DataFrame) -> DataFrame:
    """Keep rows labelled 0 or 1 and add a ``positive`` column that is true for class 1."""
    return df.filter(F.col(LABEL).isin(0.0, 1.0)).withColumn(
        "positive", F.col(LABEL) == 1.0
    )


def get_feature_width(df: DataFrame) -> int | None:
    """Return the length of the ``features`` array, which is the same for all rows, or None for an empty table."""
    first_row = df.select(F.size("features")).first()
    return first_row[0] if first_row else None
