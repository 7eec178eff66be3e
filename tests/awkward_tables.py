"""Small versions of the operator's source tables with a high rate of edge cases.

All data is synthetic, including the deliberately malformed CSV and JSON. Keys are skewed: a single customer, area,
caller and vector each account for about a third of their table, and timestamps are often tied.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.customers import CUSTOMER_SPEC, CUSTOMER_COLUMNS
from ebbwatch.sources.tables import SCHEMAS

VECTOR_TYPE = "struct<type tinyint, size int, indices array<int>, values array<double>>"
FEATURE_TABLE_SCHEMA = f"row_id bigint, features {VECTOR_TYPE}, churn double"
START_TIME = datetime(2025, 3, 3)

CATEGORIES = {
    "payment_method": ["card", "invoice, paper", 'the "usual"'],
    "contract": ["monthly", "annual", "Monthly"],
    "internet_service": ["fibre", "dsl"],
    "area": ["North", "North ", "Ésk", "E\u0301sk", "\U0001f3d4", "\uff21"],
    "senior": [0, 1],
    "household": ["single", "", " "],
    "phone_lines": [2, 10, -1],
    "support_plan": ["none"],
    "handset": ["A1", "back\\slash", "it's", "x" * 3000],
}
FEATURE_WIDTH = 2 + 2 + 1 + 6 + 3
EDGE_CASE_AMOUNTS = [
    *[
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        " -inf ",
        "+INFINITY",
        "infinit",
        "12,50",
        "1d",
        "1f",
        "0x1p3",
        "1_0",
        ".",
    ],
    *["5.", ".5", " 1.2e+03 ", "1e999", "-0", "\t7", "7\n", "٣", "e5", "--1"],
]
EDGE_CASE_BODIES = [
    *[
        None,
        "",
        " ",
        "null",
        "3",
        '"text"',
        "[]",
        "{}",
        "[[1]]",
        '[{"features": [[1]]}]',
        "features=1",
    ],
    *[
        '{"features": [[1]]} x',
        '{"features": [[1]]}]',
        '{"features": [[1]]},{"end":0}]',
        '1,{"end":0}]',
        "1,2",
    ],
    *[
        '{"features": [[1]]}{"features": [[1]]}',
        '{"features": [[1,]]}',
        "{'features': [[1]]}",
        '{"features": [[01]]}',
    ],
    *[
        '{"features": [[NaN]]}',
        '{"features": [[.5]]}',
        '{"features": [[+1]]}',
        '{"features": [[1]], "a": "\\q"}',
    ],
    *[
        '{"features": "[[1]]"}',
        '{"features": [["1"]]}',
        '{"features": [["Infinity"]]}',
        '{"features": [[true]]}',
    ],
    *[
        '{"features": [[1], null]}',
        '{"features": [[null]]}',
        '{"features": [1]}',
        '{"features": [[[1]]]}',
    ],
    *[
        '{"features": null}',
        '{"Features": [[1]]}',
        '{"a": {"features": [[1]]}}',
        '{"features": [[1], {}]}',
    ],
    *[
        '{"features": []}',
        '{"features": [[]]}',
        '{"features": [[1], []]}',
        '{"features": [[1], [1, 2]]}',
    ],
    *[
        '{"features": 3, "features": [[2]]}',
        '{"features": [[2]], "features": 3}',
        '{"f\\u0065atures": [[4]]}',
    ],
    *[
        ' {\n"features" : [ [ -1.5e0 , 2E+1 ] ]\t}\r\n',
        '{"n": "\\"features\\": [[9]]\\\\", "features": [[1], [-2]]}',
    ],
    *[
        '{"features": [[123456789012345678901234567890]], "a": {"b": 1, "b": 2}}',
        '{"features": [[1]], "a": "open',
    ],
]
EDGE_CASE_DRIFT_RESULTS = [
    *[
        None,
        "",
        "0.5",
        "null",
        "[]",
        '[{"psi": 1}]',
        "{}",
        '{"PSI": 1}',
        '{"a": {"psi": 1}}',
    ],
    *['{"psi": 1', '{"psi": 1} x'],
    *[
        '{"psi": 0.2}',
        '{"psi": 0.2001}',
        '{\n"psi": 3e-1\n}\n',
        '{"psi": 1}',
        '{"psi": -1}',
        '{"psi": 1,}',
    ],
    *[
        '{"psi": NaN}',
        '{"psi": Infinity}',
        '{"psi": -Infinity}',
        '{"psi": +Infinity}',
        '{"psi": -INF}',
        '{"psi": nan}',
    ],
    *[
        '{"psi": "NaN"}',
        '{"psi": "Infinity"}',
        '{"psi": " .5 "}',
        '{"psi": "1d"}',
        '{"psi": ""}',
        '{"psi": null}',
    ],
    *[
        '{"psi": true}',
        '{"psi": [1]}',
        '{"psi": 1, "psi": 0.1}',
        '{"psi": 1, "psi": null}',
        '{"a": NaN, "b": "INF"}',
    ],
]


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def random_timestamp(rng):
    """Sample a half-hour timestamp over three weeks, oversampling one in New York's daylight saving time gap."""
    if rng.random() < 0.05:
        return datetime(2025, 3, 9, 2, 30)
    return START_TIME + timedelta(
        days=rng.choice([0, 1, 2, 6, 7, 9, 13, 14, 22]),
        minutes=30 * rng.choice([0, 1, 7, 47]),
    )


def make_customer(rng, shift=0.0, dirt=0.015):
    row = {name: skewed_choice(rng, values) for name, values in CATEGORIES.items()}
    row["customer_id"] = skewed_choice(rng, [f"c{number}" for number in range(400)])
    row["tenure"] = rng.choice(
        [0, 6, 12, 84, 85, -1, rng.randrange(80), rng.randrange(80)]
    )
    row["monthly_charges"] = round(rng.uniform(0, 100) + shift, 1)
    row["total_charges"] = (
        rng.choice(EDGE_CASE_AMOUNTS)
        if rng.random() < 8 * dirt
        else f"{rng.uniform(0, 2000):.2f}"
    )
    churn_logit = (
        0.03 * row["monthly_charges"]
        - 0.02 * row["tenure"]
        + (row["contract"] == "monthly")
        - 2
    )
    row["churn"] = "Yes" if rng.random() < 1 / (1 + math.exp(-churn_logit)) else "No"
    edge_case_charge = rng.choice([math.nan, -math.inf, -0.0])
    edge_cases = {
        "handset": f"one-off {rng.random()}",
        "churn": "yes",
        "monthly_charges": edge_case_charge,
    }
    row |= {
        name: value for name, value in edge_cases.items() if rng.random() < 3 * dirt
    }
    return {name: None if rng.random() < dirt else value for name, value in row.items()}


def with_duplicates(rng, rows):
    return rows + [skewed_choice(rng, rows) for _ in range(len(rows) // 5)]


def feed(rng):
    def make_record(record_id):
        changed_at = random_timestamp(rng)
        published_at = changed_at + timedelta(days=rng.choice([0, 0, 0, 0, 1, 9, -8]))
        timestamps = {
            "changed_at": None if rng.random() < 0.03 else changed_at,
            "published_at": published_at,
        }
        return {
            "record_id": record_id,
            **timestamps,
            **make_customer(rng, shift=30 * (changed_at.day > 11)),
        }

    return with_duplicates(
        rng,
        [make_record(record_id) for record_id in rng.sample(range(-50, 5000), 1500)],
    )


def vector(rng, shift=0.0):
    if rng.random() < 1 / 3:
        return [1.0] + [0.0] * (FEATURE_WIDTH - 2) + [0.3]
    discrete = [float(rng.randrange(2 + i // 5)) for i in range(FEATURE_WIDTH - 4)]
    return [
        *discrete,
        0.0,
        rng.gauss(shift, 1),
        rng.uniform(0, 1),
        rng.randrange(11) / 10,
    ]


def make_feature_rows(rng, n_rows, shift):
    def to_vector_struct(values):
        if rng.random() < 0.4:
            return {"type": 1, "values": values}
        indices = [i for i, value in enumerate(values) if value]
        return {
            "type": 0,
            "size": FEATURE_WIDTH,
            "indices": indices,
            "values": [values[i] for i in indices],
        }

    def make_label(values):
        return (
            2.0
            if rng.random() < 0.02
            else float(rng.gauss(values[1] + values[-3], 1.5) > 1)
        )

    vectors = [vector(rng, shift) for _ in range(n_rows)]
    return [
        {"row_id": i, "features": to_vector_struct(vec), "churn": make_label(vec)}
        for i, vec in enumerate(vectors)
    ]


def requests(rng):
    def make_features():
        valid = [vector(rng) for _ in range(rng.choice([1, 1, 3]))]
        bad_values = [
            [*valid, valid[0][:-1] + [value]]
            for value in (None, math.nan, math.inf, -math.inf, 1e5, -1e5)
        ]
        bad_shapes = [
            None,
            [],
            [[]],
            [None],
            [*valid, None],
            [*valid, valid[0][1:]],
            [valid[0][1:]],
            [[math.nan]],
        ]
        return rng.choice(bad_values + bad_shapes) if rng.random() < 0.3 else valid

    def make_request(request_id):
        sender = {
            "caller_id": skewed_choice(rng, [1, 2, 3, None]),
            "server_id": skewed_choice(rng, [1, 2, 3, 9]),
        }
        return {
            "request_id": request_id,
            **sender,
            "received_at": random_timestamp(rng),
            "features": make_features(),
        }

    return with_duplicates(rng, [make_request(request_id) for request_id in range(400)])


def artifact(rng, old=False):
    """Build a model artifact. An ``old`` one omits a payment method (one feature) and reverses the encoder entries."""
    vocab = {
        name: [str(value) for value in values[:5]]
        for name, values in CATEGORIES.items()
    }
    vocab["payment_method"] = vocab["payment_method"][old:]
    entries = [
        {
            "column_name": name,
            "kind": CUSTOMER_SPEC.role_of(name),
            "categories": vocab[name],
        }
        for name in vocab
    ]
    for name, mean, stddev in zip(
        CUSTOMER_SPEC.numeric, (30.5, 50.0, 1000.0), (25.0, 28.1, 0.0 if old else 570.0)
    ):
        entries.append(
            {"column_name": name, "kind": "numeric", "mean": mean, "stddev": stddev}
        )
    coefficients = [rng.gauss(0, 0.6) for _ in range(FEATURE_WIDTH - old)]
    return {
        "intercept": rng.gauss(0, 0.3),
        "coefficients": coefficients,
        "encoder": entries[::-1] if old else entries,
    }


def versions(rng):
    production_tags = {"stage": "Production"}
    shared_artifact = artifact(rng)
    version_specs = [
        ("churn_log_reg", 1, production_tags, artifact(rng, old=True)),
        ("churn_log_reg", 2, None, shared_artifact),
        ("churn_log_reg", 9, production_tags | {"team": "retention"}, artifact(rng)),
        ("churn_log_reg", 10, production_tags, artifact(rng)),
        ("churn_log_reg", 11, {"stage": "production"}, shared_artifact),
        ("churn_log_reg", 13, {"Stage": "Production", "stage": None}, None),
        ("Churn_Log_Reg", 10, production_tags, artifact(rng)),
        ("../rüral 100%", 1, production_tags, artifact(rng, old=True)),
        ("lost", 4, production_tags, None),
        ("untagged", 1, {}, artifact(rng)),
    ]
    return [
        dict(
            model_name=name,
            version=n,
            run_id=n if n > 1 else None,
            created_at=START_TIME,
            tags=tags,
            artifact=model,
        )
        for name, n, tags, model in version_specs
    ]


def stage_events(rng):
    def make_event(event_id):
        name = rng.choice(
            ["churn_log_reg"] * 6 + ["Churn_Log_Reg", "untagged", "unknown"]
        )
        stage = rng.choice(
            ["Production", "Production", "Archived", "Archived", "Production ", None]
        )
        version = rng.choice([1, 2, 9, 10, 10, 13, 77])
        return dict(
            event_id=event_id,
            changed_at=random_timestamp(rng),
            model_name=name,
            version=version,
            stage=stage,
        )

    return with_duplicates(rng, [make_event(event_id) for event_id in range(70)])


def server_loads(rng):
    causes = ["startup", "refresh"]
    return [
        {
            "load_id": i,
            "tried_at": random_timestamp(rng),
            "server_id": rng.randrange(1, 6),
            "cause": rng.choice(causes),
        }
        for i in range(70)
    ]


def run_reports(rng):
    def make_metric():
        value = rng.choice([0.7, 0.8, 0.8, math.nan, math.inf, rng.random()])
        name = rng.choice(["auc", "auc", "pr", "AUC"])
        return {
            "name": name,
            "value": value,
            "logged_at": rng.choice([START_TIME, random_timestamp(rng)]),
        }

    def make_report(run_id):
        params = {
            key: rng.choice(["0", "0.0", "", None])
            for key in rng.sample(["tol", "Tol", ""], rng.randrange(4))
        }
        return {
            "run_id": run_id,
            "experiment": skewed_choice(
                rng, ["training", "Training", "", "a/b=c", "007", "prüfung " * 40]
            ),
            "run_name": rng.choice(["LogisticRegression", None]),
            "status": skewed_choice(rng, ["FINISHED", "FAILED", "finished"]),
            "started_at": random_timestamp(rng),
            "ended_at": None if rng.random() < 0.1 else random_timestamp(rng),
            "model_name": skewed_choice(
                rng, ["churn_log_reg", "Churn_Log_Reg", "new", None]
            ),
            "metrics": (
                None
                if rng.random() < 0.1
                else [make_metric() for _ in range(rng.randrange(5))]
            ),
            "params": None if rng.random() < 0.1 else params,
        }

    return with_duplicates(rng, [make_report(run_id) for run_id in range(200)])


def csv_line(values, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", "")


def make_export_lines(rng, headers, n_rows, quoting=csv.QUOTE_MINIMAL, dirt=0.25):
    """Generate the lines of one CSV export. Columns outside the customer schema are named after their data type."""
    extras = {
        "int": ["+5", "-2147483648", "0000000000000000000000007", ""],
        "bigint": ["1", "2147483648"],
        "double": ["9223372036854775808", " 1", "NaN", "-Infinity"],
        "string": ["1", " "],
        "empty": [""],
    }
    names = {column.header: column.name for column in CUSTOMER_COLUMNS}
    lines = [csv_line(headers, quoting)]
    for _ in range(n_rows):
        row = make_customer(rng)
        if rng.random() < dirt:
            row["tenure"] = rng.choice(
                [" 7 ", "+7", "7.0", "seven", "2147483648", "1e1", " "]
            )
        line = csv_line(
            [
                row[names[h]] if h in names else rng.choice(extras.get(h, ["x"]))
                for h in headers
            ],
            quoting,
        )
        misquoted = [line + '"', '"' + line, 'a"b' + line, '"a"b' + line]
        malformed = ["", " ", lines[0], line[: len(line) // 2], line + ",", *misquoted]
        lines.append(rng.choice(malformed) if rng.random() < dirt else line)
    return lines


def export_lines(rng):
    headers = [column.header for column in CUSTOMER_COLUMNS]
    files = [
        make_export_lines(rng, headers, 400),
        make_export_lines(rng, headers[::-1], 60, csv.QUOTE_ALL),
        make_export_lines(
            rng,
            [
                "int",
                "bigint",
                *headers,
                "double",
                "string",
                "empty",
                "",
                'a,"b"',
                "int",
            ],
            80,
        ),
        make_export_lines(rng, headers[1:], 5),
        make_export_lines(rng, [*headers, "Churn"], 5),
        make_export_lines(rng, ["\ufeff" + headers[0], *headers[1:]], 5),
        make_export_lines(rng, headers, 0),
        ['"broken,header', "1,2"],
        make_export_lines(rng, headers, 5),
    ]
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, file in enumerate(files, -1)
        for line_no, line in enumerate(file, 1)
    ]
    missing = {(7, 1), (-1, 5), (-1, 6)}
    return rng.sample(
        [row for row in rows if (row["file_id"], row["line_no"]) not in missing],
        len(rows) - len(missing),
    )


def write_tables(output_dir, seed=7):
    rng = random.Random(seed)
    bodies = [
        {"body_id": i, "received_at": START_TIME, "body": body}
        for i, body in enumerate(EDGE_CASE_BODIES)
    ]
    tables = {
        "subscribers": [
            {"row_id": row_id, **make_customer(rng)}
            for row_id in rng.sample(range(5000), 900)
        ],
        "subscriber_feed": feed(rng),
        "export_lines": export_lines(rng),
        "train_vectors": make_feature_rows(rng, 700, shift=0.0),
        "test_vectors": make_feature_rows(rng, 300, shift=1.0),
        "predict_requests": requests(rng),
        "request_bodies": with_duplicates(rng, bodies),
        "model_versions": versions(rng),
        "stage_events": stage_events(rng),
        "server_loads": server_loads(rng),
        "run_reports": run_reports(rng),
        "drift_results": [
            {"result_id": i, "written_at": START_TIME, "body": body}
            for i, body in enumerate(EDGE_CASE_DRIFT_RESULTS)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS.get(name, FEATURE_TABLE_SCHEMA)),
            f"{output_dir}/{name}.parquet",
        )
