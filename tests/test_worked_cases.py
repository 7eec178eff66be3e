"""Test queries on small synthetic datasets against hand-calculated results.

The model has ten features: a monthly contract indicator, six zero-weight category indices and three unscaled numerics.
Its margin is ``-1 + 2 * monthly + 0.1 * tenure - 0.1 * monthly_charges``.
"""

from datetime import datetime, timedelta
from math import exp, log

import pyarrow.parquet as pq
import pytest
from pytest import approx

from ebbwatch.customers import CUSTOMER_SPEC
from ebbwatch.queries import catalogue
from ebbwatch.sources.tables import SCHEMAS
from tests.awkward_tables import FEATURE_TABLE_SCHEMA, make_arrow_table

MODEL_NAME = "churn_log_reg"

# Population stability index (PSI) when bin proportions shift from 50/50 to 75/25 and to 100/0, respectively.
PSI_QUARTERS = 0.25 * log(3)
PSI_ONE_SIDED = 0.5 * log(2) + (0.5 - 1e-6) * log(0.5 / 1e-6)


def day(offset):
    return datetime(2025, 3, 3) + timedelta(days=offset)


def loss(margin):
    return log(1 + exp(-margin))


def make_customer(row_id=0, **values):
    categorical_defaults = dict.fromkeys(CUSTOMER_SPEC.categoricals, "1") | {
        "senior": 1,
        "phone_lines": 1,
        "contract": "annual",
    }
    numeric_defaults = {"tenure": 0, "monthly_charges": 0.0, "total_charges": "0"}
    return (
        {"row_id": row_id, "customer_id": f"c{row_id}", "churn": "No"}
        | categorical_defaults
        | numeric_defaults
        | values
    )


def record(record_id, days=0, **values):
    return make_customer(record_id, **values) | {
        "record_id": record_id,
        "changed_at": day(days),
        "published_at": day(days),
    }


def vector(monthly=0.0, tenure=0.0):
    return [monthly, *[0.0] * 6, tenure, 0.0, 0.0]


def make_feature_rows(*vectors):
    return [
        {"row_id": i, "features": {"type": 1, "values": values}, "churn": 0.0}
        for i, values in enumerate(vectors)
    ]


def make_request(request_id, *vectors, days=0, caller=1, server=1):
    return dict(
        request_id=request_id,
        caller_id=caller,
        server_id=server,
        received_at=day(days),
        features=list(vectors),
    )


def version(version_number, stage, intercept=-1.0, contracts=("monthly", "annual")):
    categories = dict.fromkeys(CUSTOMER_SPEC.categoricals, ["1"]) | {
        "contract": contracts
    }
    encoder = [
        {
            "column_name": name,
            "kind": CUSTOMER_SPEC.role_of(name),
            "categories": categories[name],
        }
        for name in categories
    ]
    encoder += [
        {"column_name": name, "kind": "numeric", "mean": 0.0, "stddev": 1.0}
        for name in CUSTOMER_SPEC.numeric
    ]
    coefficients = [2.0] * (len(contracts) - 1) + [0.0] * 6 + [0.1, -0.1, 0.0]
    artifact = {
        "intercept": intercept,
        "coefficients": coefficients,
        "encoder": encoder,
    }
    return {
        "model_name": MODEL_NAME,
        "version": version_number,
        "created_at": day(0),
        "tags": {"stage": stage},
        "artifact": artifact,
    }


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name, **tables):
        for name, rows in (
            {"model_versions": [version(1, "Production")]} | tables
        ).items():
            pq.write_table(
                make_arrow_table(rows, SCHEMAS.get(name, FEATURE_TABLE_SCHEMA)),
                tmp_path / f"{name}.parquet",
            )
        return sorted(
            map(tuple, catalogue()[query_name](spark, str(tmp_path)).collect())
        )

    return run_query


def test_promotion_gate_blocks_worse_models_and_mismatched_feature_layouts(ask):
    """The served model gives the two churned customers margins of -1 and 0."""
    candidates = [
        (2, 0.0, ("monthly", "annual")),
        (3, -2.0, ("monthly", "annual")),
        (4, 5.0, ("annual",)),
        (5, 5.0, ("a", "b")),
    ]
    rows = ask(
        "promotion_gate",
        subscriber_feed=[
            record(1, churn="Yes"),
            record(2, 1, churn="Yes", tenure=10),
            record(3, customer_id="c2"),
        ],
        model_versions=[
            version(1, "Production"),
            *(
                version(version_number, "Staging", *model_args)
                for version_number, *model_args in candidates
            ),
        ],
    )
    loss_reductions = loss(-1) - loss(0), loss(0) - loss(1)
    assert rows[0] == (
        2,
        2,
        approx(sum(loss_reductions) / 2),
        approx((loss_reductions[0] - loss_reductions[1]) / 2),
        "promote",
        None,
    )
    assert [row[4:] for row in rows[1:]] == [
        ("hold", "no_clear_gain"),
        ("hold", "other_layout"),
        ("hold", "other_layout"),
    ]
    assert rows[2][2] > rows[0][2]


def test_churn_reasons_include_only_positive_contributions(ask):
    """The training means are 0.5 for the monthly contract indicator and 10 for tenure."""
    customers = [
        make_customer(1, contract="monthly", tenure=40),
        make_customer(2, contract="monthly"),
        make_customer(3),
    ]
    rows = ask(
        "churn_reasons",
        subscribers=customers,
        train_vectors=make_feature_rows(vector(), vector(1, 20)),
    )
    assert [(*row[:2], *row[4:]) for row in rows] == [
        (1, 1, "tenure", approx(3)),
        (1, 2, "contract", approx(1)),
        (2, 1, "contract", approx(1)),
    ]


def test_drift_attribution_decomposes_mean_margin_shift(ask):
    feed = [
        record(1, tenure=30),
        record(1, tenure=30),
        record(2, 6, tenure=50, monthly_charges=8.0),
    ]
    rows = ask(
        "drift_attribution",
        subscriber_feed=feed,
        train_vectors=make_feature_rows(vector(), vector(1, 20)),
    )
    assert {row[:2] for row in rows} == {(day(0).date(), 2)} and len(rows) == 12
    assert {row[2]: row[3] for row in rows if row[3]} == approx(
        {"contract": -1, "tenure": 3, "monthly_charges": -0.4}
    )


TWO_TENURE_CUSTOMERS = [make_customer(1), make_customer(2, tenure=10)]


def make_daily_records(*tenures_by_day):
    return [
        record(10 * days + i, days, tenure=tenure)
        for days, tenures in enumerate(tenures_by_day)
        for i, tenure in enumerate(tenures)
    ]


def test_retraining_day_becomes_next_baseline(ask):
    rows = ask(
        "retrain_calendar",
        subscribers=TWO_TENURE_CUSTOMERS,
        subscriber_feed=make_daily_records([0, 10], [0, 0, 0, 10], [0, 0, 0, 10]),
    )
    assert [row[1:] for row in rows] == [
        (2, 0, "stop", None),
        (4, approx(PSI_QUARTERS), "retrain", None),
        (4, 0, "stop", day(1).date()),
    ]


def test_rolling_drift_uses_previous_seven_days_as_baseline(ask):
    feed = make_daily_records(
        [10, 10, 10], [0], [], [], [], [], [], [10], [0, 0, 0, 10]
    )
    rows = [
        row
        for row in ask(
            "rolling_drift", subscribers=TWO_TENURE_CUSTOMERS, subscriber_feed=feed
        )
        if row[1] == "tenure"
    ]
    assert [row[2:4] for row in rows] == [(3, 1), (4, 1), (2, 4)] and rows[2][4:] == (
        approx(PSI_QUARTERS),
        True,
    )


def test_category_drift_detects_shifted_new_and_missing_categories(ask):
    feed = [record(i, area=area, handset="new") for i, area in enumerate("1112")]
    drift_by_column = {
        row[0]: row[1:]
        for row in ask(
            "category_drift",
            subscribers=[make_customer(1), make_customer(2, area="2")],
            subscriber_feed=feed,
        )
    }
    assert drift_by_column["area"] == (
        2,
        0,
        0,
        approx(PSI_QUARTERS),
        True,
    ) and drift_by_column["contract"] == (1, 0, 0, 0, False)
    assert drift_by_column["handset"] == (
        2,
        1,
        1,
        approx(2 * (1 - 1e-6) * log(1e6)),
        True,
    )


def test_area_drift_uses_per_area_baseline(ask):
    customers = [
        *TWO_TENURE_CUSTOMERS,
        make_customer(3, area="2", tenure=10),
        make_customer(4, area="2", tenure=20),
    ]
    feed = [
        record(i, area=area, tenure=tenure)
        for i, (area, tenure) in enumerate(zip("1122", [0, 10, 0, 10]))
    ]
    rows = [
        row
        for row in ask("area_drift", subscribers=customers, subscriber_feed=feed)
        if row[1] == "tenure"
    ]
    assert rows == [
        ("1", "tenure", 2, 2, 0, False),
        ("2", "tenure", 2, 2, approx(PSI_ONE_SIDED), True),
    ]


def test_caller_drift_detects_unscaled_features(ask):
    requests = [
        make_request(1, vector(), vector(tenure=1)),
        make_request(2, vector(tenure=40), vector(tenure=70), caller=2),
    ]
    rows = ask(
        "caller_drift",
        predict_requests=[*requests, requests[0]],
        train_vectors=make_feature_rows(vector(), vector(tenure=1)),
    )
    assert rows == [(1, 2, 0, 0, 0), (2, 2, approx(PSI_ONE_SIDED), 7, 2)]


# Version 2 is promoted on day 1 and archived on day 3, and version 1 is archived on day 5.
REGISTRY_HISTORY = {
    "model_versions": [version(1, "Production"), version(2, None)],
    "stage_events": [
        {
            "event_id": days,
            "changed_at": day(days),
            "model_name": MODEL_NAME,
            "version": version_number,
            "stage": stage,
        }
        for days, version_number, stage in [
            (1, 2, "Production"),
            (2, 1, "Production"),
            (3, 2, "Archived"),
            (5, 1, "Archived"),
        ]
    ],
    "server_loads": [
        {"load_id": i, "tried_at": day(days), "server_id": server, "cause": cause}
        for i, (server, days, cause) in enumerate(
            [
                (1, 0, "startup"),
                (1, 2, "refresh"),
                (1, 6, "refresh"),
                (2, 0, "startup"),
                (2, 6, "startup"),
            ]
        )
    ],
    "predict_requests": [
        make_request(i, vector(), days=days, server=1 + i // 4)
        for i, days in enumerate([0, 1, 2, 4, 4, 7])
    ],
}


def test_model_rollback_reports_promotion_rollback_and_withdrawal(ask):
    expected = [
        (day(1), 1, 2, "promotion"),
        (day(3), 2, 1, "rollback"),
        (day(5), 1, None, "withdrawal"),
    ]
    assert [row[1:] for row in ask("model_rollback", **REGISTRY_HISTORY)] == expected


def test_model_stays_loaded_after_failed_refresh_but_not_failed_startup(ask):
    assert ask("model_status", **REGISTRY_HISTORY) == [
        (1, True, "2", "Production", day(2), 1, 4),
        (2, False, "none", "none", None, 1, 2),
    ]


def test_stale_serving_counts_requests_by_model_status(ask):
    assert ask("stale_serving", **REGISTRY_HISTORY) == [
        (1, 4, 2, 1, 1, 0),
        (2, 2, 1, 0, 0, 1),
    ]


def test_prediction_outcome_is_next_label_with_strictly_later_timestamp(ask):
    changes = [
        (1, 0, "No"),
        (2, 0, None),
        (3, 1, "yes"),
        (4, 2, "No"),
        (5, 2, "Yes"),
        (6, 3, None),
    ]
    feed = [
        record(record_id, days, customer_id="c", churn=churn)
        for record_id, days, churn in changes
    ]
    assert [
        (row[0], *row[3:]) for row in ask("prediction_outcomes", subscriber_feed=feed)
    ] == [
        (1, 5, "Yes", 2 * 86_400, False),
        (2, 5, "Yes", 2 * 86_400, False),
        (3, 5, "Yes", 86_400, False),
        (4, None, None, None, None),
        (6, None, None, None, None),
    ]
