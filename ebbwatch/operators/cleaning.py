"""Validate customer rows for modelling and report rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ebbwatch.customers import CUSTOMER_SPEC, FeatureSpec
from ebbwatch.functions import numbers
from ebbwatch.functions.literals import quoted
from ebbwatch.operators.reshaping import cast_to_string, melt
from ebbwatch.runtime import create_local_df


def cast_numeric_or_drop(df: DataFrame, name: str) -> DataFrame:
    """Parse a string column as numeric and drop the rows where it is null or cannot be parsed."""
    return df.withColumn(name, numbers.parse_amount(F.col(name))).filter(
        F.col(name).isNotNull()
    )


def is_finite(df: DataFrame, name: str) -> Column:
    """Check whether a column holds a finite number or a decimal string representing one. The result is never null."""
    column = F.col(quoted(name))
    if isinstance(df.schema[name].dataType, StringType):
        return column.isNotNull() & numbers.is_finite_decimal(column)
    return column.isNotNull() & numbers.is_finite(column.cast("double"))


def all_finite(df: DataFrame, names: Sequence[str]) -> Column:
    return reduce(and_, [is_finite(df, name) for name in names], F.lit(True))


def finite_values(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Cast the named columns to double, replacing non-finite values with null."""
    return [
        F.when(is_finite(df, name), F.col(quoted(name)).try_cast("double")).alias(name)
        for name in names
    ]


def is_complete(df: DataFrame, spec: FeatureSpec = CUSTOMER_SPEC) -> Column:
    """Check whether a row can be encoded: all attributes are non-null and all numeric attributes are finite."""
    not_null_sql = " AND ".join(
        ["true", *[f"{quoted(name)} IS NOT NULL" for name in spec.categoricals]]
    )
    return F.expr(not_null_sql) & all_finite(df, spec.numeric)


def is_labelled(spec: FeatureSpec = CUSTOMER_SPEC) -> Column:
    """Check whether the label exactly matches one of its two valid values. The result is never null."""
    return cast_to_string(spec.label).isin(spec.stayed, spec.left).eqNullSafe(True)


def filter_complete_rows(df: DataFrame, spec: FeatureSpec = CUSTOMER_SPEC) -> DataFrame:
    return df.filter(is_complete(df, spec))


def filter_labelled_rows(df: DataFrame, spec: FeatureSpec = CUSTOMER_SPEC) -> DataFrame:
    """Return complete rows with a valid label, adding a ``positive`` column that is true for churned customers."""
    labelled_df = filter_complete_rows(df.filter(is_labelled(spec)), spec)
    return labelled_df.withColumn("positive", cast_to_string(spec.label) == spec.left)


def rejection_reason(df: DataFrame, spec: FeatureSpec = CUSTOMER_SPEC) -> Column:
    """Return the reason a row is incomplete, or null for complete rows."""
    missing_reasons = [
        F.when(F.isnull(quoted(name)), f"missing {name}") for name in spec.attributes
    ]
    invalid_reasons = [
        F.when(~is_finite(df, name), f"invalid {name}") for name in spec.numeric
    ]
    return F.coalesce(*missing_reasons, *invalid_reasons)


def filter_incomplete_rows(
    df: DataFrame, spec: FeatureSpec = CUSTOMER_SPEC
) -> DataFrame:
    """Return the rows that cannot be encoded, adding a ``reason`` column."""
    return df.filter(~is_complete(df, spec)).withColumn(
        "reason", rejection_reason(df, spec)
    )


def build_validation_report(
    df: DataFrame, spec: FeatureSpec = CUSTOMER_SPEC, position_col: str = "row_id"
) -> DataFrame:
    """Report null, invalid and distinct counts and the first bad row for each column, in a single scan.

    Aggregating by value before aggregating by column finds duplicate identifiers and exact distinct counts in the
    same shuffle. Numeric columns are grouped only by status (null, valid or invalid), so each has at most three groups.
    """
    names = (spec.identifier, *spec.attributes, spec.label)

    def validate_column(name: str) -> Column:
        if name in spec.numeric:
            text = F.lit(None).cast("string")
            is_valid = is_finite(df, name)
        else:
            text = cast_to_string(name)
            is_valid = is_labelled(spec) if name == spec.label else F.lit(True)
        return F.struct(
            text.alias("text"),
            F.when(~F.isnull(quoted(name)), is_valid).alias("usable"),
        )

    value_counts = (
        melt(
            df,
            [position_col],
            {name: validate_column(name) for name in names},
            "finding",
        )
        .groupBy("column_name", "finding.text", "finding.usable")
        .agg(F.count("*").alias("n"), F.min(position_col).alias("first_row"))
    )
    placeholder_df = create_local_df(
        df.sparkSession, [{"column_name": name} for name in names], "column_name string"
    )
    n, is_null = F.col("n"), F.col("usable").isNull()
    is_invalid = ~is_null & (
        ~F.col("usable") | ((F.col("column_name") == spec.identifier) & (n > 1))
    )
    return (
        value_counts.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(is_null, n)).alias("n_null"),
            F.sum(F.when(is_invalid, n)).alias("n_invalid"),
            F.when(~F.col("column_name").isin(*spec.numeric), F.count("text")).alias(
                "n_distinct"
            ),
            F.min(F.when(is_null | is_invalid, F.col("first_row"))).alias(
                "first_bad_row"
            ),
        )
        .fillna(0, ["n_rows", "n_null", "n_invalid"])
    )
