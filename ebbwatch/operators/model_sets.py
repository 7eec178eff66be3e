"""Score raw rows with multiple models, each with its own preprocessing, in a single scan.

Each category is looked up once in the union of all model vocabularies. Its contribution to each model's margin is
stored in array literals, like the weights and scaling, so the generated code does not grow with the number of models.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.literals import typed_literal, index_of, quoted
from ebbwatch.operators.encoding import ColumnEncoding
from ebbwatch.operators.models import Model, with_prediction
from ebbwatch.operators.reshaping import cast_to_string
from ebbwatch.runtime import ensure_min_partitions

# A task that shuffles its scores buffers all of them until the shuffle write completes.
SCORES_PER_TASK = 2_000_000

_NUMBER = "_model_number"

# Maps a model index to that model's encoding and coefficients for one column.
EncodingsByModel = dict[int, tuple[ColumnEncoding, Sequence[float]]]


def _lookup_by_model(values: dict[int, object], n_models: int, dtype: str) -> Column:
    return F.get(
        typed_literal([values.get(i) for i in range(n_models)], f"array<{dtype}>"),
        F.col(_NUMBER),
    )


def _categorical_term(
    name: str, uses: EncodingsByModel, n_models: int, place: str
) -> tuple[Column, Column]:
    vocabulary = sorted(
        {category for entry, _ in uses.values() for category in entry.categories}
    )
    effects = {}
    for model_index, (entry, weights) in uses.items():
        category_to_index = {
            category: index for index, category in enumerate(entry.categories)
        }
        indices = [
            category_to_index.get(category, len(category_to_index))
            for category in [*vocabulary, None]
        ]
        one_hot = [*weights, 0.0, 0.0]
        effects[model_index] = [
            one_hot[index] if entry.kind == "one_hot" else index * weights[0]
            for index in indices
        ]
    category_index = F.coalesce(
        index_of(vocabulary, cast_to_string(name)), F.lit(len(vocabulary))
    )
    return (
        category_index,
        _lookup_by_model(effects, n_models, "array<double>")[F.col(place)],
    )


def _numeric_term(
    name: str, uses: EncodingsByModel, n_models: int, place: str
) -> tuple[Column, Column]:
    params = {
        i: [entry.mean, entry.stddev, *weights]
        for i, (entry, weights) in uses.items()
        if entry.stddev
    }
    mean, stddev, weight = (
        _lookup_by_model({i: params[i][j] for i in params}, n_models, "double")
        for j in range(3)
    )
    return (
        F.col(quoted(name)).try_cast("double"),
        (F.col(place) - mean) / stddev * weight,
    )


def _score(
    customers: DataFrame,
    models: Sequence[Model],
    model_index: Column,
    min_tasks: int | None = None,
) -> DataFrame:
    inline = defaultdict(dict)
    table_backed = defaultdict(dict)
    for i, model in enumerate(models):
        encoder = model.require_encoder()
        for entry, offset in zip(encoder.entries, encoder.first_slots):
            uses = (
                table_backed[encoder, entry]
                if entry.needs_table
                else inline[entry.column_name, entry.is_categorical]
            )
            uses[i] = (
                entry,
                model.classifier.coefficients[offset : offset + entry.width],
            )

    inputs, inline_terms, table_terms = {}, [], []
    for (name, is_categorical), uses in inline.items():
        alias = f"_input_{len(inputs)}"
        inputs[alias], term = (_categorical_term if is_categorical else _numeric_term)(
            name, uses, len(models), alias
        )
        inline_terms.append(term)
    df = customers.withColumns(inputs) if inputs else customers
    if min_tasks is not None:
        df = ensure_min_partitions(df, min_tasks)
    for (encoder, entry), uses in table_backed.items():
        index = F.col(alias := f"_input_{len(inputs) + len(table_terms)}")
        df = encoder.index(df, [entry]).withColumnRenamed(entry.index_column, alias)
        weights = _lookup_by_model(
            {i: uses[i][1] for i in uses}, len(models), "array<double>"
        )
        table_terms.append(
            F.get(weights, index.cast("int"))
            if entry.kind == "one_hot"
            else index * weights[0]
        )

    def model_attribute(getter: Callable[[Model], object], dtype: str) -> Column:
        return _lookup_by_model(
            dict(enumerate(map(getter, models))), len(models), dtype
        )

    total = sum(
        (F.coalesce(term, F.lit(0.0)) for term in table_terms + inline_terms),
        F.lit(0.0),
    )
    scored = df.withColumn(_NUMBER, model_index).select(
        *map(quoted, customers.columns),
        model_attribute(lambda model: model.name, "string").alias("model_name"),
        model_attribute(lambda model: model.version, "bigint").alias("version"),
        (
            model_attribute(lambda model: model.classifier.intercept, "double") + total
        ).alias("margin"),
    )
    return with_prediction(scored)


def estimate_scoring_tasks(n_customers: int, n_models: int) -> int:
    """Return the task count that bounds scores per task. Spark sizes scans by bytes, ignoring the number of models."""
    return math.ceil(n_customers * n_models / SCORES_PER_TASK)


def score_with_all_models(
    customers: DataFrame, models: Sequence[Model], min_tasks: int | None = None
) -> DataFrame:
    """Score complete rows with every model, adding its ``model_name`` and ``version``.

    With ``min_tasks``, rows are repartitioned after the category lookup, to shuffle indices rather than strings.
    """
    return _score(
        customers,
        models,
        F.explode(typed_literal(list(range(len(models))), "array<int>")),
        min_tasks,
    )


def score_by_version(
    customers: DataFrame, models: Sequence[Model], version: Column
) -> DataFrame:
    """Score each complete row with the model matching its ``version``. The added columns are null if none matches."""
    position = F.array_position(
        typed_literal([model.version for model in models], "array<bigint>"), version
    )
    return _score(customers, models, (position - 1).cast("int"))
