"""Test that the encoder matches MLlib's feature transformers without collecting large vocabularies."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import functions as F

from ebbwatch.customers import CUSTOMER_SPEC, FeatureSpec
from ebbwatch.errors import InputError
from ebbwatch.operators import encoding, joins
from ebbwatch.operators.cleaning import filter_complete_rows
from ebbwatch.operators.encoding import Encoder
from ebbwatch.operators.models import Classifier, Model
from ebbwatch.operators.preparation import PreparationConfig
from ebbwatch.operators.splitting import split_by_customer
from ebbwatch.runtime import create_local_df
from ebbwatch.sources.tables import read_table


@pytest.fixture
def customers(spark, small_dir):
    return read_table(spark, small_dir, "subscribers")


def collect_feature_matrix(df):
    return np.array([np.array(row.features) for row in df.orderBy("row_id").collect()])


def test_feature_vectors_match_mllib_transformers(customers):
    df = filter_complete_rows(customers).withColumn(
        "total_charges", F.col("total_charges").cast("double")
    )
    index_cols = [f"{name}_no" for name in CUSTOMER_SPEC.categoricals]
    one_hot_cols = [f"{name}_hot" for name in CUSTOMER_SPEC.one_hot]
    stages = [
        StringIndexer(
            inputCols=list(CUSTOMER_SPEC.categoricals), outputCols=index_cols
        ),
        OneHotEncoder(
            inputCols=[f"{name}_no" for name in CUSTOMER_SPEC.one_hot],
            outputCols=one_hot_cols,
        ),
        VectorAssembler(inputCols=list(CUSTOMER_SPEC.numeric), outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="z", withMean=True),
        VectorAssembler(
            inputCols=[
                *one_hot_cols,
                *[f"{name}_no" for name in CUSTOMER_SPEC.indexed],
                "z",
            ],
            outputCol="features",
        ),
    ]
    expected = collect_feature_matrix(Pipeline(stages=stages).fit(df).transform(df))
    np.testing.assert_allclose(
        collect_feature_matrix(Encoder.fit(df).transform(df)), expected, atol=1e-12
    )


def test_large_vocabularies_stay_distributed_and_match_inline_encoding(
    customers, request
):
    df = filter_complete_rows(customers)
    inline_encoder = Encoder.fit(df)
    request.getfixturevalue("nothing_is_small")
    join_encoder = Encoder.fit(df)
    assert inline_encoder.vocabulary is None
    assert max(len(entry.categories or ()) for entry in join_encoder.entries) <= 3
    np.testing.assert_allclose(
        collect_feature_matrix(join_encoder.transform(df)),
        collect_feature_matrix(inline_encoder.transform(df)),
    )


def test_shuffles_only_rare_category_rows_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(encoding, "N_COMMON_CATEGORIES", 5)
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 10 = 0, 'one-off ' || id, string(id % 3)) AS handset"
    )
    encoder = Encoder.fit(
        df.filter("id >= 100"),
        FeatureSpec(one_hot=(), indexed=("handset",), numeric=()),
    )
    expected = dict(encoder.vocabulary.select("category", "category_index").collect())

    salted_dfs = []
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda salted_df: salted_dfs.append(salted_df) or salted_df.checkpoint(),
    )
    encoded = encoder.transform(
        df.unionByName(spark.range(1), allowMissingColumns=True)
    ).collect()
    assert len(encoded) == 20_001
    assert all(
        row.features == [expected.get(row.handset, len(expected))] for row in encoded
    )
    assert (
        [salted_df.count() for salted_df in salted_dfs]
        == [sum(row.features[0] >= 5 for row in encoded)]
        == [1999]
    )


def test_scores_high_cardinality_one_hot_column(spark):
    df = spark.range(1500).selectExpr("id", "format_string('%04d', id) AS plan")
    encoder = Encoder.fit(df, FeatureSpec(one_hot=("plan",), indexed=(), numeric=()))
    model = Model("wide", 1, Classifier(0.5, tuple(map(float, range(1499)))), encoder)
    for scored_df in (
        model.classifier.score(encoder.transform(df)),
        model.score_customers(df),
    ):
        assert dict(scored_df.select("id", "margin").collect()) == {
            i: i % 1499 + 0.5 for i in range(1500)
        }


def test_handles_frequency_ties_constants_and_single_categories(spark):
    spec = FeatureSpec(
        one_hot=("letter", "only"), indexed=("a.number",), numeric=("rising", "flat")
    )
    values = zip("bbaacddd", [2, 10] * 4, [1, 1, 1, 1, 3, 3, 3, 3])
    df = create_local_df(
        spark,
        [
            {"letter": a, "only": "x", "a.number": b, "rising": c, "flat": 0.1}
            for a, b, c in values
        ],
        "letter string, only string, `a.number` int, rising int, flat double",
    ).repartition(3)
    encoder = Encoder.fit(df, spec)
    assert [entry.categories for entry in encoder.categoricals] == [
        ("d", "a", "b", "c"),
        ("x",),
        ("10", "2"),
    ]
    assert encoder.slot_names == [
        "letter=d",
        "letter=a",
        "letter=b",
        "a.number",
        "rising",
        "flat",
    ]
    rarest_category_row = encoder.transform(df).filter("letter = 'c'").first()
    assert rarest_category_row.features == pytest.approx(
        [0, 0, 0, 1, (7 / 8) ** 0.5, 0]
    )


def test_fit_is_independent_of_test_rows_and_partitioning(customers):
    config = PreparationConfig()
    encoder = config.fit(customers)
    is_test = split_by_customer("customer_id") == "test"
    modified_df = customers.withColumn(
        "area", F.when(is_test, "moved").otherwise(F.col("area"))
    )
    modified_df = modified_df.withColumn(
        "tenure", F.col("tenure") + is_test.cast("int") * 500
    )
    for before, after in zip(
        encoder.entries, config.fit(modified_df.repartition(7)).entries
    ):
        assert after == replace(
            before, mean=pytest.approx(before.mean), stddev=pytest.approx(before.stddev)
        )


def test_positive_label_is_minority_class_unless_specified(customers):
    flipped_df = customers.withColumn(
        "churn", F.expr("CASE churn WHEN 'Yes' THEN 'No' WHEN 'No' THEN 'Yes' END")
    )
    assert PreparationConfig().fit(flipped_df).labels == ("Yes", "No")
    assert PreparationConfig(positive_label="Yes").fit(flipped_df).labels == (
        "No",
        "Yes",
    )


def test_unseen_categories_follow_skip_keep_or_error_policy(customers):
    encoder = PreparationConfig().fit(customers)
    with_unseen_df = PreparationConfig(unseen="keep").encode(customers, encoder, "test")
    n_unseen = with_unseen_df.filter("n_unseen > 0").count()
    assert (
        n_unseen
        == PreparationConfig()
        .dropped(customers, encoder)
        .filter("reason = 'unseen category'")
        .count()
        > 0
    )
    assert (
        PreparationConfig().encode(customers, encoder, "test").count()
        == with_unseen_df.count() - n_unseen
    )
    dropped_counts = [
        PreparationConfig(unseen=policy).dropped(customers, encoder).count()
        for policy in ("skip", "keep")
    ]
    assert dropped_counts[0] - dropped_counts[1] == n_unseen
    with pytest.raises(Exception, match="unseen in training"):
        PreparationConfig(unseen="error").encode(customers, encoder, "test").count()


def test_rejects_invalid_config_and_missing_or_reserved_columns(customers):
    with pytest.raises(InputError, match="unseen must be"):
        PreparationConfig(unseen="guess")
    with pytest.raises(InputError, match="between 0 and 1"):
        PreparationConfig(test_ratio=30).fit(customers)
    with pytest.raises(InputError, match="contract, tenure"):
        PreparationConfig().fit(customers.drop("tenure", "contract"))
    reserved_name_df = customers.withColumnRenamed("household", "Margin")
    with pytest.raises(InputError, match="must be renamed: Margin"):
        PreparationConfig(CUSTOMER_SPEC.for_columns(reserved_name_df.columns)).fit(
            reserved_name_df
        )
