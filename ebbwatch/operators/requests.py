"""Parse, validate and score requests, each of which holds a matrix of encoded feature rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions import json_text
from ebbwatch.operators.models import Classifier, apply_weights
from ebbwatch.operators.reshaping import deduplicate_by_key
from ebbwatch.runtime import materialize


def _is_empty() -> Column:
    return ~(F.array_size("features") > 0).eqNullSafe(True)


def _common_width() -> Column:
    """Return the length shared by all rows of ``features``, or null if lengths differ or any row is null."""
    width = F.array_size(F.get("features", 0))
    return F.when(F.forall("features", lambda row: F.array_size(row) == width), width)


def _all_finite() -> Column:
    """Check that every feature value is finite and non-null.

    ``array_contains`` returns null rather than false for an array with a null, so the NaN check also catches nulls.
    """
    values = F.flatten("features")
    has_no_nan_or_null = F.array_contains(values, math.nan).eqNullSafe(False)
    return (
        has_no_nan_or_null
        & (F.array_min(values) > -math.inf)
        & (F.array_max(values) < math.inf)
    )


def parse_request_bodies(bodies: DataFrame) -> DataFrame:
    """Add ``status`` (ok, bad_json, bad_schema or bad_shape) and, for ok requests, the ``features`` matrix."""
    parsed = F.col("_parsed")
    parsed_bodies = (
        bodies.withColumn("_parsed", json_text.parse_object(F.col("body")))
        .withColumn("_text", json_text.get_member(parsed, "features")["value"])
        .withColumn("features", json_text.matrix_value(F.col("_text")))
    )
    non_object_status = F.when(
        json_text.is_json(F.col("body")), "bad_schema"
    ).otherwise("bad_json")
    status = (
        F.when(~json_text.is_object(parsed), non_object_status)
        .when(F.isnull("features"), "bad_schema")
        .when(_common_width() > 0, "ok")
        .otherwise("bad_shape")
    )
    valid_features = F.when(F.col("status") == "ok", F.col("features")).alias(
        "features"
    )
    return parsed_bodies.withColumn("status", status).select(
        *bodies.columns, "status", valid_features
    )


def rejection_reason(width: Column | int) -> Column:
    """Return the reason a model of this width would reject the request, or null if the request is valid.

    A single invalid row rejects the whole request.
    """
    return (
        F.when(_is_empty(), "empty")
        .when(~_common_width().eqNullSafe(width), "wrong_width")
        .when(~_all_finite(), "bad_value")
    )


def check_signatures(requests: DataFrame, widths: DataFrame) -> DataFrame:
    """Add the counts of accepted requests and of rejected requests, by reason, for each model's ``width``.

    Requests are pre-aggregated by shape, so the cost does not grow with the number of models.
    """
    shape_columns = [
        _is_empty().alias("is_empty"),
        _common_width().alias("width"),
        _all_finite().alias("is_finite"),
    ]
    aggregates = [
        F.count("*").alias("n"),
        F.count_if("is_empty").alias("empty"),
        F.count_if("is_finite").alias("finite"),
    ]
    counts = materialize(
        deduplicate_by_key(requests, "request_id", *shape_columns)
        .groupBy("width")
        .agg(*aggregates)
    )
    n_requests, n_empty = (
        F.lit(n or 0).cast("bigint")
        for n in counts.agg(F.sum("n"), F.sum("empty")).first()
    )
    n_matching = F.coalesce("n", F.lit(0))
    n_finite = F.coalesce("finite", F.lit(0))
    return widths.join(counts, "width", "left").select(
        *widths.columns,
        n_empty.alias("n_empty"),
        (n_requests - n_empty - n_matching).alias("n_wrong_width"),
        (n_matching - n_finite).alias("n_bad_value"),
        n_finite.alias("n_accepted"),
    )


def explode_accepted_requests(
    requests: DataFrame, width: int, *keep_columns: Column | str
) -> DataFrame:
    """Explode valid requests into ``request_id``, ``position`` and ``features`` rows, without deduplicating."""
    accepted = requests.filter(rejection_reason(width).isNull())
    return accepted.select(
        "request_id",
        *keep_columns,
        F.posexplode("features").alias("position", "features"),
    )


def answer(requests: DataFrame, width: int | None) -> DataFrame:
    """Score each request with its own ``intercept`` and ``coefficients``, which are null if there is no model.

    A scored request produces one row with status ok per feature row. Any other request produces one row at
    position -1 with a ``reason`` and its matrix in ``rejected_features``. Redelivered requests produce duplicate
    rows; prefer deduplicating this result, which is much narrower than the input.
    """
    has_no_model = F.isnull("coefficients")
    is_accepted = F.isnull("reason")
    validated = requests.withColumn(
        "reason",
        F.when(has_no_model, "no_model").otherwise(
            rejection_reason(F.size("coefficients"))
        ),
    )
    with_status = validated.select(
        *[name for name in validated.columns if name != "features"],
        F.when(is_accepted, "ok")
        .when(has_no_model, "no_model")
        .otherwise("rejected")
        .alias("status"),
        F.when(~is_accepted, F.col("features")).alias("rejected_features"),
        F.when(is_accepted, F.col("features")).alias("_matrix"),
    )
    exploded = with_status.select(
        "*", F.posexplode_outer("_matrix").alias("position", "features")
    ).drop("_matrix")
    return (
        apply_weights(exploded, width)
        .drop("features", "margin")
        .fillna(-1, ["position"])
    )


def score_requests_with_classifier(
    classifier: Classifier, requests: DataFrame
) -> DataFrame:
    """Score every request with the same classifier. See ``answer`` for the output format."""
    return answer(requests.withColumns(classifier.columns()), classifier.width)


def traffic_counts() -> list[Column]:
    """Return traffic aggregates for deduplicated responses. Each request has exactly one row at position 0 or -1."""
    return [
        F.expr("count_if(position <= 0) AS n_requests"),
        F.expr("count_if(position < 0) AS n_rejected"),
        F.expr("count_if(position >= 0) AS n_rows"),
        F.expr("count_if(prediction = 1) AS n_churn"),
    ]
