"""Feature attribution: decompose a margin into per-attribute contributions.

A linear model's margin is a sum, so each attribute's contribution is exact. To make contributions interpretable,
each is measured relative to the same attribute's mean contribution in the training table.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.functions.literals import double_sql
from ebbwatch.operators.models import Model


def _parts(model: Model) -> dict[str, Column]:
    terms = [
        f"features[{index}] * {double_sql(weight)}"
        for index, weight in enumerate(model.classifier.coefficients)
    ]
    entries = model.require_encoder().entries
    end_offsets = accumulate(entry.width for entry in entries)
    return {
        e.column_name: F.expr(" + ".join(["0D", *terms[end - e.width : end]]))
        for e, end in zip(entries, end_offsets)
    }


def feature_contributions(model: Model, training_df: DataFrame) -> dict[str, Column]:
    """Return each attribute's margin contribution minus its training mean, as an expression over ``features``."""
    contributions = _parts(model)
    size_range = F.array(F.min(F.size("features")), F.max(F.size("features")))
    vector_sizes, *means = training_df.agg(
        size_range, *map(F.avg, contributions.values())
    ).first()
    if set(vector_sizes) != {model.classifier.width}:
        raise InputError(
            f"the training table is empty, or its vectors lack the model's {model.classifier.width} slots"
        )
    return {
        name: contribution - mean
        for (name, contribution), mean in zip(contributions.items(), means)
    }


def top_contributions(effects_by_name: dict[str, Column], k: int) -> Column:
    """Return a row's top ``k`` positive effects as an array of ``column_name`` and ``effect``, with ties sorted by name."""
    pairs = [
        F.struct((-effect).alias("key"), F.lit(name).alias("name"))
        for name, effect in effects_by_name.items()
    ]
    top_k = F.filter(
        F.slice(F.sort_array(F.array(*pairs)), 1, k), lambda pair: pair["key"] < 0
    )
    return F.transform(
        top_k,
        lambda pair: F.struct(
            pair["name"].alias("column_name"), (-pair["key"]).alias("effect")
        ),
    )
