"""Fitted preprocessing that encodes customer attributes as a feature vector.

The layout and defaults match MLlib's StringIndexer, OneHotEncoder and StandardScaler. However, those hold every
vocabulary in one JVM, and the cardinality of a column like ``handset`` keeps growing with the table. Here, small
vocabularies are inlined as literals in the query plan, while large ones stay in a DataFrame and are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ebbwatch.customers import CUSTOMER_SPEC, FeatureSpec
from ebbwatch.functions.literals import double_sql, index_of, quoted
from ebbwatch.operators.joins import Lookup
from ebbwatch.operators.profiles import (
    profile_columns,
    sample_stddev,
    build_vocabularies,
)
from ebbwatch.operators.reshaping import cast_to_string, deduplicate_by_key
from ebbwatch.runtime import create_local_df, materialize

# Maximum size, in categories and in bytes, of a vocabulary that is collected and inlined in the query plan.
MAX_INLINE_CATEGORIES = 1024
MAX_INLINE_BYTES = 256 * 2**10

# Number of most frequent categories that get a separate lookup when a vocabulary is too large to broadcast.
N_COMMON_CATEGORIES = 10_000

# One-hot blocks up to this width are unrolled into one expression per slot, so they stay eligible for codegen.
_MAX_UNROLLED_WIDTH = 16


def fits_inline(n_categories: Column, n_bytes: Column) -> Column:
    return (n_categories <= MAX_INLINE_CATEGORIES) & (n_bytes <= MAX_INLINE_BYTES)


@dataclass(frozen=True)
class ColumnEncoding:
    """Encoding parameters for one column. ``categories`` is None if the vocabulary is too large to inline."""

    column_name: str
    kind: str
    n_categories: int = 0
    categories: tuple[str, ...] | None = None
    mean: float | None = None
    stddev: float | None = None

    @property
    def is_categorical(self) -> bool:
        return self.kind != "numeric"

    @property
    def needs_table(self) -> bool:
        return self.is_categorical and self.categories is None

    @property
    def width(self) -> int:
        """Number of feature slots. One-hot encoding drops the last (rarest) category, which the intercept absorbs."""
        return max(self.n_categories - 1, 0) if self.kind == "one_hot" else 1

    @property
    def index_column(self) -> str:
        return f"_index_of_{self.column_name}"

    @property
    def slot_names(self) -> list[str] | None:
        """Feature slot names, or None if there are too many to inline. ``Encoder.slot_table`` works at any size."""
        if self.kind != "one_hot":
            return [self.column_name]
        return (
            None
            if self.needs_table
            else [
                f"{self.column_name}={label}" for label in self.categories[: self.width]
            ]
        )

    def value_expression(self) -> str:
        """Return SQL for the single value this column sets. For one-hot, that is 1, or 0 if the index has no slot."""
        index = quoted(self.index_column)
        if self.kind == "one_hot":
            return f"if({index} < {self.width}, 1D, 0D)"
        if self.kind == "indexed":
            return f"double({index})"
        if not self.stddev:
            return "0D"
        raw_value = f"try_cast({quoted(self.column_name)} AS double)"
        return f"({raw_value} - {double_sql(self.mean)}) / {double_sql(self.stddev)}"

    def slot_expression(self, offset: int) -> str:
        """Return SQL for the vector index that holds the result of ``value_expression``."""
        return (
            f"int({offset} + {quoted(self.index_column)})"
            if self.kind == "one_hot"
            else str(offset)
        )

    def unrolled_expressions(self) -> list[str]:
        if self.kind != "one_hot":
            return [self.value_expression()]
        return [
            f"if({quoted(self.index_column)} = {slot}, 1D, 0D)"
            for slot in range(self.width)
        ]

    def array_expression(self) -> str:
        """Return SQL for an array of this column's slots. The expression size is bounded regardless of width."""
        if self.width <= _MAX_UNROLLED_WIDTH:
            return f"array({', '.join(self.unrolled_expressions())})"
        return f"transform(sequence(0, {self.width - 1}), _slot -> if({quoted(self.index_column)} = _slot, 1D, 0D))"

    def weighted_expression(self, offset: int) -> str:
        """Return SQL for the dot product of this column's slots and ``coefficients``. One-hot needs only one lookup."""
        if self.kind == "one_hot":
            index = quoted(self.index_column)
            return f"if({index} < {self.width}, coefficients[{offset} + {index}], 0D)"
        return f"({self.value_expression()}) * coefficients[{offset}]"


class _LargeVocabulary:
    """Lookup table for one column's vocabulary, materialized and sized once and reused across joins."""

    def __init__(self, entry: ColumnEncoding, vocabulary: DataFrame):
        column_vocab = vocabulary.filter(
            F.col("column_name") == entry.column_name
        ).select("category", "category_index")
        table = materialize(column_vocab.toDF("_category", entry.index_column))
        self.entry = entry
        self.whole = Lookup(table, ["_category"])
        self.common = None
        if not self.whole.fits_broadcast:
            self.common = Lookup(
                table.filter(F.col(quoted(entry.index_column)) < N_COMMON_CATEGORIES),
                ["_category"],
            )

    def join(self, rows: DataFrame) -> DataFrame:
        """Join in the category index, broadcasting frequent categories where possible so most rows avoid a shuffle."""
        keyed = rows.withColumn("_category", cast_to_string(self.entry.column_name))
        if self.common is None or not self.common.fits_broadcast:
            return self.whole.join(keyed, "left").drop("_category")
        rare_rows = self.whole.join(self.common.join(keyed, "anti"), "left")
        return self.common.join(keyed).unionByName(rare_rows).drop("_category")


@dataclass(frozen=True)
class Encoder:
    """Fitted feature encoder.

    ``entries`` are in slot order, ``vocabulary`` holds the large vocabularies as (column_name, category,
    category_index), and ``labels`` are the values of the ``label`` column for class 0 and class 1.
    """

    entries: tuple[ColumnEncoding, ...]
    vocabulary: DataFrame | None = None
    labels: tuple[str, str] = (CUSTOMER_SPEC.stayed, CUSTOMER_SPEC.left)
    identifier: str = CUSTOMER_SPEC.identifier
    label: str = CUSTOMER_SPEC.label

    @classmethod
    def fit(cls, rows: DataFrame, spec: FeatureSpec = CUSTOMER_SPEC) -> Encoder:
        return cls.from_profile(
            materialize(profile_columns(rows, spec.categoricals, spec.numeric)), spec
        )

    @classmethod
    def from_profile(
        cls, profile: DataFrame, spec: FeatureSpec = CUSTOMER_SPEC
    ) -> Encoder:
        """Build an encoder from a materialized profile, checking each vocabulary's size before collecting it."""
        summary = profile.groupBy("column_name").agg(
            F.count("category").alias("n_categories"),
            fits_inline(F.count("category"), F.sum(F.octet_length("category"))).alias(
                "is_short"
            ),
            F.max("mean").alias("mean"),
            F.max(sample_stddev()).alias("stddev"),
        )
        stats = {row.column_name: row for row in summary.collect()}
        large_vocab_cols = [
            name
            for name in spec.categoricals
            if name in stats and not stats[name].is_short
        ]
        inline_vocabs = {
            name: [] for name in spec.categoricals if name not in large_vocab_cols
        }
        counts = profile.filter(F.col("column_name").isin(list(inline_vocabs))).select(
            "column_name", "category", "n"
        )
        for row in sorted(counts.collect(), key=lambda row: (-row.n, row.category)):
            inline_vocabs[row.column_name].append(row.category)

        def build_entry(name: str) -> ColumnEncoding:
            kind = spec.role_of(name)
            if name in inline_vocabs:
                return ColumnEncoding(
                    name, kind, len(inline_vocabs[name]), tuple(inline_vocabs[name])
                )
            if name in large_vocab_cols:
                return ColumnEncoding(name, kind, stats[name].n_categories)
            if name in stats:
                return ColumnEncoding(
                    name, kind, mean=stats[name].mean, stddev=stats[name].stddev
                )
            return ColumnEncoding(name, kind, mean=0.0, stddev=0.0)

        vocabulary = (
            materialize(
                build_vocabularies(
                    profile.filter(F.col("column_name").isin(large_vocab_cols))
                )
            )
            if large_vocab_cols
            else None
        )
        return cls(
            tuple(map(build_entry, spec.attributes)),
            vocabulary,
            (spec.stayed, spec.left),
            spec.identifier,
            spec.label,
        )

    @property
    def width(self) -> int:
        return sum(entry.width for entry in self.entries)

    @property
    def first_slots(self) -> list[int]:
        return list(accumulate((entry.width for entry in self.entries), initial=0))[:-1]

    @property
    def slot_names(self) -> list[str] | None:
        """All feature slot names, or None if there are too many to inline."""
        names = [entry.slot_names for entry in self.entries]
        return None if None in names else [name for block in names for name in block]

    def slot_table(self, spark: SparkSession) -> DataFrame:
        """Return every ``slot`` with its ``slot_name``: the column name, or ``column=category`` for one-hot slots."""
        blocks = list(zip(self.entries, self.first_slots))
        inline_slots = [
            pair
            for entry, offset in blocks
            for pair in enumerate(entry.slot_names or [], offset)
        ]
        rows = [{"slot": slot, "slot_name": name} for slot, name in inline_slots]
        table = create_local_df(spark, rows, "slot int, slot_name string").coalesce(1)
        for entry, offset in (block for block in blocks if block[0].slot_names is None):
            index, name = F.col("category_index"), F.concat_ws(
                "=", "column_name", "category"
            )
            column_vocab = self.vocabulary.filter(
                (F.col("column_name") == entry.column_name) & (index < entry.width)
            )
            table = table.union(column_vocab.select((offset + index).cast("int"), name))
        return table

    @cached_property
    def _vocabulary_hashes(self) -> dict[str, int]:
        if self.vocabulary is None:
            return {}
        row_hash = F.xxhash64("category", F.col("category_index").cast("bigint"))
        return dict(
            self.vocabulary.groupBy("column_name").agg(F.bit_xor(row_hash)).collect()
        )

    @property
    def layout(self) -> list:
        """Feature layout that callers depend on. Equal for encoders with the same slot names in the same order."""
        names = [(entry.column_name, entry.slot_names) for entry in self.entries]
        return [
            (name, self._vocabulary_hashes[name] if slots is None else slots)
            for name, slots in names
            if slots != []
        ]

    @property
    def digest(self) -> str:
        """Hash of the fitted state, stable across save and load. Equal for encoders that produce the same vectors."""
        return hashlib.sha256(
            repr((self.entries, sorted(self._vocabulary_hashes.items()))).encode()
        ).hexdigest()[:32]

    @property
    def categoricals(self) -> list[ColumnEncoding]:
        return [entry for entry in self.entries if entry.is_categorical]

    @property
    def spec(self) -> FeatureSpec:
        """The columns that this encoder reads."""
        kinds = ("one_hot", "indexed", "numeric")
        roles = {
            kind: tuple(
                entry.column_name for entry in self.entries if entry.kind == kind
            )
            for kind in kinds
        }
        return FeatureSpec(self.identifier, self.label, **roles)

    @cached_property
    def _long_vocabularies(self) -> dict[ColumnEncoding, _LargeVocabulary]:
        return {
            entry: _LargeVocabulary(entry, self.vocabulary)
            for entry in self.entries
            if entry.needs_table
        }

    def index(
        self, rows: DataFrame, only: Sequence[ColumnEncoding] | None = None
    ) -> DataFrame:
        """Add an ``index_column`` for each categorical column. Unseen and null values map to ``n_categories``."""
        indices = {}
        for entry in only or self.categoricals:
            if entry.needs_table:
                rows = self._long_vocabularies[entry].join(rows)
                category_index = F.col(quoted(entry.index_column))
            else:
                category_index = index_of(
                    entry.categories, cast_to_string(entry.column_name)
                )
            indices[entry.index_column] = F.coalesce(
                category_index, F.lit(entry.n_categories)
            )
        return rows.withColumns(indices)

    def _finish(self, indexed: DataFrame, name: str, expression: str) -> DataFrame:
        unseen_flags = [
            f"int({quoted(entry.index_column)} = {entry.n_categories})"
            for entry in self.categoricals
        ]
        result = indexed.withColumns(
            {
                name: F.expr(expression),
                "n_unseen": F.expr(" + ".join(["0", *unseen_flags])),
            }
        )
        return result.drop(*[entry.index_column for entry in self.categoricals])

    def assemble(self, indexed: DataFrame) -> DataFrame:
        """Assemble the index and numeric columns into a ``features`` array and add ``n_unseen``."""
        if any(entry.width > _MAX_UNROLLED_WIDTH for entry in self.entries):
            blocks = ", ".join(entry.array_expression() for entry in self.entries)
            return self._finish(indexed, "features", f"concat({blocks})")
        values = ", ".join(
            expr for entry in self.entries for expr in entry.unrolled_expressions()
        )
        return self._finish(indexed, "features", f"array({values})")

    def vectorize(self, indexed: DataFrame) -> DataFrame:
        """Like ``assemble``, but produce an MLlib vector, using MLlib's size heuristic to choose sparse or dense.

        Row size then scales with the number of columns rather than their cardinality. Spark SQL has no sparse vector
        constructor, so the vector is parsed from its serialized form.
        """
        if 1.5 * (len(self.entries) + 1) >= self.width:
            return self.assemble(indexed).withColumn(
                "features", array_to_vector("features")
            )
        elements = ", ".join(
            f"named_struct('slot', {entry.slot_expression(offset)}, 'value', {entry.value_expression()})"
            for entry, offset in zip(self.entries, self.first_slots)
        )
        vector_struct = f"named_struct('type', 0Y, 'size', {self.width}, 'indices', features.slot, 'values', features.value)"
        sparse_df = self._finish(
            indexed, "features", f"filter(array({elements}), _cell -> _cell.value != 0)"
        )
        return sparse_df.withColumn(
            "features",
            F.from_json(
                F.expr(f"to_json(array({vector_struct}))"), ArrayType(VectorUDT())
            )[0],
        )

    def weigh(self, indexed: DataFrame) -> DataFrame:
        """Compute ``margin`` from each indexed row's ``intercept`` and ``coefficients``, and add ``n_unseen``.

        The margin exactly matches that of the assembled vector, without building the vector.
        """
        terms = " + ".join(
            [
                "0D",
                *map(
                    ColumnEncoding.weighted_expression, self.entries, self.first_slots
                ),
            ]
        )
        return self._finish(indexed, "margin", f"intercept + ({terms})").drop(
            "intercept", "coefficients"
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` array and ``n_unseen``, the number of categories not seen during fitting.

        The result is only valid for rows without missing values.
        """
        return self.assemble(self.index(rows))

    def index_once(
        self, records: DataFrame, key: str, *keep: Column | str
    ) -> DataFrame:
        """Apply ``index``, then deduplicate by ``key``, so the shuffle carries numbers instead of strings."""
        feature_cols = [
            (
                quoted(entry.index_column)
                if entry.is_categorical
                else F.col(quoted(entry.column_name)).try_cast("double")
            )
            for entry in self.entries
        ]
        return deduplicate_by_key(self.index(records), key, *keep, *feature_cols)

    def transform_once(
        self, records: DataFrame, key: str, *keep: Column | str
    ) -> DataFrame:
        """Like ``transform``, but deduplicate records by ``key``."""
        return self.assemble(self.index_once(records, key, *keep)).drop(
            *self.spec.numeric
        )
