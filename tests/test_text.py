"""Tests for parsing numbers, CSV lines and JSON bodies. All malformed input is synthetic."""

import json
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.functions import numbers
from ebbwatch.functions.csv_text import split_fields
from ebbwatch.functions.literals import index_of
from ebbwatch.operators.requests import parse_request_bodies
from ebbwatch.runtime import create_local_df
from tests.awkward_tables import EDGE_CASE_BODIES, csv_line


def apply_to_texts(spark, column_fn, texts):
    df = create_local_df(spark, [{"text": text} for text in texts], "text string")
    return [value for (value,) in df.select(column_fn(F.col("text"))).collect()]


def test_parse_amount(spark):
    valid_cases = {
        " 12.5 ": 12.5,
        "1e2": 100,
        "5.": 5,
        "-.5": -0.5,
        "Infinity": math.inf,
        " -iNf": -math.inf,
    }
    assert apply_to_texts(spark, numbers.parse_amount, valid_cases) == list(
        valid_cases.values()
    )
    assert set(
        apply_to_texts(
            spark,
            numbers.parse_amount,
            [None, "", " ", "abc", "NaN", "1d", "12,50", "1\n", "."],
        )
    ) == {None}


def test_parse_int(spark):
    texts = [" +7 ", "-2147483648", "2147483648", "7.0", "\t7"]
    assert apply_to_texts(spark, numbers.parse_int, texts) == [
        7,
        -(2**31),
        None,
        None,
        None,
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab",$\\ é', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_lines_round_trip(spark, records):
    assert apply_to_texts(spark, split_fields, map(csv_line, records)) == records


def test_malformed_quoting_returns_null(spark):
    lines = ['"a', 'a"', '"a"b', 'a"b"c', '"a" ,b', ' "a"', '"a""', 'a,""""",b']
    assert apply_to_texts(spark, split_fields, lines) == [None] * len(lines)


def test_very_long_fields_do_not_cause_stack_overflow(spark):
    record = ['x"' * 200_000, *[","] * 20_000]
    assert apply_to_texts(spark, split_fields, [csv_line(record)]) == [record]


def test_index_of_handles_small_and_large_vocabularies(spark):
    for vocabulary in ([], ["", "a"], [f"é{i}\U0001f4f1" for i in range(500)]):
        indices = apply_to_texts(
            spark, lambda text: index_of(vocabulary, text), [*vocabulary, "other", None]
        )
        assert indices == [*range(len(vocabulary)), None, None]


def parse_with_python(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return "bad_json", None
    rows = payload.get("features") if isinstance(payload, dict) else None
    if type(rows) is not list or not all(
        type(row) is list and set(map(type, row)) <= {float} for row in rows
    ):
        return "bad_schema", None
    return (
        ("ok", rows)
        if len({len(row) for row in rows}) == 1 and rows[0]
        else ("bad_shape", None)
    )


def test_request_body_parsing_matches_strict_json_parser(spark):
    rng = random.Random(4)

    def mutate(body):
        position = rng.randrange(len(body))
        return (
            body[:position]
            + rng.choice(["", *'[]{}",:\\ \n0-e.~'])
            + body[position + rng.randrange(2) :]
        )

    large_body = json.dumps({"features": [[1.5] * 20] * 5000})
    bodies = [
        *EDGE_CASE_BODIES,
        large_body,
        '{"features": [[1e999, -0]]}',
        *(mutate(body) for body in EDGE_CASE_BODIES * 100 if body),
    ]
    parsed_df = parse_request_bodies(
        create_local_df(
            spark, [{"body": body} for body in bodies], "body string"
        ).repartition(2)
    )
    for body, status, features in parsed_df.collect():
        assert (status, features) == parse_with_python(body), body
