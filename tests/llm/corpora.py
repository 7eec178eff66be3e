"""Small test corpora. All words and texts are synthetic."""

import random
import re

from ebbwatch.runtime import create_local_df

# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "range",
    "content",
    "rank",
    "node",
    "identity",
    "block",
    "rows",
    "label",
    "level",
    "score",
    "lines",
    "digest",
    "ids",
    "count",
    "kept",
    "n_words",
    "kept_text",
    "length",
    "payload",
    "value",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "12 345 ... !!",
    "Ünï cödé   no-break em \x85 \x1c sep é ΟΔΥΣΣΕΥΣ İstanbul",
    "汉字没有空格😀👍🏽",
    "nul\x00inside it's they'LL <|endoftext|> x<|startoftext|>y",
    "  leading   and trailing \n\n",
]


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed, n_words, syllables="ba de ki lo mu na po ri su ta ve wo"):
    rng, syllables = random.Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS])


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, with an extra column for each name in ``CLASHING_COLUMNS``."""
    df = create_local_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id long, text string",
    )
    return with_clashing_columns(df.repartition(n_partitions))


def make_edge_case_rows(first_id=1000):
    """Return rows covering edge-case texts, three exact duplicates, an id with two texts, and null and extreme ids."""
    duplicate_row = (first_id - 1, generate_text("repeated", 40))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[duplicate_row] * 3,
        (first_id - 2, generate_text("one text", 30)),
        (first_id - 2, generate_text("another text", 30)),
        (None, duplicate_row[1]),
        (None, generate_text("unnamed", 30)),
        (-(2**63), generate_text("lowest", 20)),
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def id_order(doc_id):
    return (doc_id is None, doc_id or 0)


def brute_force_components(n_rows, has_edge):
    """Return each row's connected component as a set of row indices, using all-pairs comparison."""
    components = [{row} for row in range(n_rows)]
    for i in range(n_rows):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    return components


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
