import textwrap
from pathlib import Path

import pytest

from ebbwatch.llm import queries
from ebbwatch.llm.licence_texts import DIGESTS, LICENCE_TEXTS
from ebbwatch.llm.licences import scan_licences
from ebbwatch.llm.tables import read_corpus
from ebbwatch.operators import joins
from ebbwatch.runtime import create_local_df
from tests.llm.corpora import (
    documents,
    get_final_plan,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

MIT = LICENCE_TEXTS["MIT"]
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")


def run_licence_scan(spark, texts, catalogue=None):
    rows = (
        scan_licences(documents(spark, list(enumerate(texts))), catalogue)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.licence, row.licences, row.kind) for row in rows]


def test_detects_all_licence_texts_regardless_of_line_wrapping(spark):
    def wrap_as_comment(text, width):
        clauses = (
            text.replace("\n", " ")
            .replace(" 1. ", "\n1. ")
            .replace(" 2. ", "\n2. ")
            .replace(" 3. ", "\n3. ")
        )
        return "\r\n".join(
            f" * {line}"
            for clause in clauses.split("\n")
            for line in textwrap.wrap(clause, width)
        )

    cases = [
        (name, wrap_as_comment(text, width))
        for name, text in LICENCE_TEXTS.items()
        for width in range(30, 100, 3)
    ]
    assert [
        result[0] for result in run_licence_scan(spark, [text for _, text in cases])
    ] == [name for name, _ in cases]


def test_ignores_case_punctuation_copyright_lines_and_spelling_variants(spark):
    # The copyright holders are fictional.
    texts = [
        f"The MIT License (MIT)\n\nCopyright (c) 2019-2024 Example Ltd.\n© Another Holder\n\n{MIT}\n",
        "// COPYRIGHT 2001 Nobody\n"
        + MIT.upper().replace('"', "“").replace("SUBLICENSE", "SUB-LICENCE"),
        MIT.replace("COPYRIGHT HOLDERS", "copyright\nowners").replace(
            "software and associated", "software & associated"
        ),
    ]
    assert run_licence_scan(spark, texts) == [("MIT", ["MIT"], "permissive")] * 3
    bulleted_text = (
        LICENCE_TEXTS["BSD-3-Clause"]
        .replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "iii) ")
    )
    assert run_licence_scan(spark, [bulleted_text])[0][0] == "BSD-3-Clause"


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(),
    reason="this system has no folder of published licences",
)
def test_detects_long_licences_by_digest(spark):
    cases = []
    for name in sorted(set(DIGESTS.values())):
        text = (
            SYSTEM_LICENCES_DIR / (name.removesuffix(".0") if "GPL" in name else name)
        ).read_text("utf-8")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        # The copyright holder and the added condition are fictional.
        reformatted = "Copyright (C) 2020 Example Ltd.\n" + text.upper().replace(
            "LICENSE", "LICENCE"
        )
        cases += [
            (name, text),
            (name, terms),
            (name, reformatted.replace("\n", "\r\n# ")),
            (None, text + "Not for sale."),
        ]
    assert [
        result[0] for result in run_licence_scan(spark, [text for _, text in cases])
    ] == [name for name, _ in cases]


def test_matches_only_full_texts_and_full_lines(spark):
    texts = [
        MIT.replace("without restriction", "with restriction"),
        MIT + " The Software shall not be sold.",
        "This is not released under the MIT License.",
        f"{generate_text(1, 30)}\nReleased under the MIT licence!\n{generate_text('long', 500_000)}\nLicensed under CC BY-NC 4.0.",
        "# SPDX-License-Identifier: GPL-3.0",
    ]
    assert run_licence_scan(spark, texts) == [
        *[(None, [], "unknown")] * 3,
        (None, ["CC-BY-NC-4.0", "MIT"], "restricted"),
        ("GPL-3.0", ["GPL-3.0"], "copyleft"),
    ]


def test_custom_catalogue_handles_ties_and_null_text_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    entries = [
        ("B", "copyleft", "Do as you like."),
        ("A", "permissive", "do as you LIKE"),
        ("C", "restricted", None),
    ]
    catalogue = create_local_df(
        spark,
        [dict(zip(("licence", "kind", "text"), entry)) for entry in entries],
        "licence string, kind string, text string",
    )
    assert run_licence_scan(spark, ["Do as\nyou like", "", MIT], catalogue) == [
        ("A", ["A", "B"], "copyleft"),
        *[(None, [], "unknown")] * 2,
    ]


def test_edge_case_rows_are_unmatched_and_plan_has_no_python_udfs(spark):
    result_df = scan_licences(documents(spark, make_edge_case_rows()))
    assert sort_rows(
        (row.doc_id, row.kind) for row in result_df.collect()
    ) == sort_rows((row[0], "unknown") for row in set(make_edge_case_rows()))
    plan = get_final_plan(result_df)
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
    assert run_licence_scan(spark, []) == []


def test_query_detects_licence_notices(spark, data_dir):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    rows = (
        queries.licence_scan(spark, data_dir)
        .join(read_corpus(spark, data_dir), "doc_id")
        .collect()
    )
    for phrase, name in licence_by_phrase.items():
        expected_ids = {row.doc_id for row in rows if phrase in row.text}
        matched_ids = {row.doc_id for row in rows if name in row.licences}
        assert matched_ids and len(matched_ids & expected_ids) >= 0.8 * len(
            matched_ids | expected_ids
        )
