import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ebbwatch.llm import components as contraction
from ebbwatch.llm import pigeonhole
from ebbwatch.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicates,
)
from ebbwatch.operators import joins
from ebbwatch.runtime import create_local_df
from tests.llm.corpora import (
    brute_force_components,
    documents,
    id_order,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_fingerprint(text):
    words = [
        "".join(char.lower() if "A" <= char <= "Z" else char for char in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_near_duplicate_chain():
    """Yield documents that each differ from the previous by one word, so distant ones connect only transitively."""
    rng = random.Random(1)
    words = generate_text("base", 300).split()
    for doc_id in range(60):
        words[rng.randrange(len(words))] = f"change{doc_id}"
        yield 500 - doc_id, " ".join(words)


ROWS = [
    *make_edge_case_rows(),
    *make_near_duplicate_chain(),
    *[(i, generate_text(i, 50)) for i in range(40)],
]
FINGERPRINTS = [reference_fingerprint(text) for _, text in ROWS]
CLUSTERS = brute_force_components(
    len(ROWS), lambda i, j: (FINGERPRINTS[i] ^ FINGERPRINTS[j]).bit_count() <= 3
)
CANONICAL_IDS = [
    min((ROWS[i][0] for i in cluster), key=id_order) for cluster in CLUSTERS
]


def test_connected_components_match_brute_force(spark):
    expected = [
        (row[0], f"{fingerprint:016x}", canonical_id)
        for row, fingerprint, canonical_id in zip(ROWS, FINGERPRINTS, CANONICAL_IDS)
    ]
    assert sort_rows(
        find_near_duplicates(documents(spark, ROWS)).collect()
    ) == sort_rows(expected)
    assert max(map(len, CLUSTERS)) > 5


def test_keeps_one_row_per_component_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    docs = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {
        min(cluster): (canonical_id,)
        for cluster, canonical_id in zip(CLUSTERS, CANONICAL_IDS)
    }
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        expected.values()
    )


def test_shingle_hashes_match_spark_xxhash64(spark):
    hashed_df = (
        spark.range(70)
        .selectExpr("'é b ' || left(sha2('a', 512), id + 1) AS text")
        .select("text", F.xxhash64("text"))
    )
    texts, expected = hashed_df.toArrow().columns
    assert (
        compute_fingerprints(texts.combine_chunks(), 3).view(np.int64).tolist()
        == expected.to_pylist()
    )


@pytest.mark.parametrize("slice_bytes", [1, 50])
def test_shingles_are_preserved_across_slice_boundaries(monkeypatch, slice_bytes):
    for module in ("simhash", "words"):
        monkeypatch.setattr(f"ebbwatch.llm.{module}.SLICE_BYTES", slice_bytes)
    assert (
        compute_fingerprints(pa.array([text for _, text in ROWS]), 3).tolist()
        == FINGERPRINTS
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("distance, n_parts", [(3, 2), (3, 3), (3, 4), (2, 7)])
def test_components_match_brute_force_when_biased_bits_skew_buckets(
    spark, monkeypatch, distance, n_parts
):
    monkeypatch.setattr(pigeonhole, "STRIP_ROWS", 16)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) | 0xFFFF_FFFF_0000_0000 for _ in range(6)]
    fingerprints = sorted(
        {
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 3))
            for _ in range(500)
        }
    )
    node_ids = np.array(fingerprints, np.uint64).view(np.int64)
    nodes = create_local_df(
        spark, [{"node": value} for value in node_ids.tolist()], "node long"
    )
    edges = pigeonhole.find_hamming_edges(nodes, distance, n_parts).toArrow()
    forest = contraction.spanning_forest_edges(
        edges["node"].to_numpy(), edges["root"].to_numpy()
    )
    clusters = brute_force_components(
        len(fingerprints),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance,
    )
    expected = {
        (node, node_ids[list(cluster)].min())
        for node, cluster in zip(node_ids, clusters)
    }
    assert (
        set(zip(forest["node"], forest["root"]))
        == {pair for pair in expected if pair[0] != pair[1]}
        != set()
    )


def make_isolated_pairs():
    """Generate synthetic fingerprints with one constant 16-bit segment and three skewed, low-cardinality segments.

    Each has exactly one neighbour, differing by one bit in each of those three, so a missed edge cannot be masked by
    a transitive match. The flipped bits vary so that neighbours land in buckets with different sizes and strip counts.
    """
    rng = random.Random(4)
    shifts = (0, 16, 32)
    segments = []
    while len(segments) < 24:
        segment = rng.getrandbits(16)
        if all((segment ^ other).bit_count() > 5 for other in segments):
            segments.append(segment)
    base_fingerprints = sorted(
        {
            sum(rng.choices(segments, range(8, 32))[0] << shift for shift in shifts)
            for _ in range(900)
        }
    )
    neighbours = [
        base ^ sum(1 << (shift + rng.randrange(16)) for shift in shifts)
        for base in base_fingerprints
    ]
    return np.array(base_fingerprints + neighbours)


@pytest.mark.parametrize("strip_rows", [16, 50, pigeonhole.STRIP_ROWS])
def test_finds_isolated_pairs_with_unequal_radii_regardless_of_strip_size(
    spark, monkeypatch, strip_rows
):
    monkeypatch.setattr(pigeonhole, "STRIP_ROWS", strip_rows)
    fingerprints = make_isolated_pairs()
    adjacency = np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3, 1)
    assert ((adjacency | adjacency.T).sum(axis=1) == 1).all()
    nodes = create_local_df(
        spark, [{"node": value} for value in fingerprints.tolist()], "node long"
    )
    radii = pigeonhole.allocate_radii(
        pigeonhole.ProbePlan.fit(nodes, 3, None).costs(
            pigeonhole.unpack_bits(fingerprints)
        )
    )
    assert (radii.min(axis=0) == -1).all() and (radii.max(axis=0) >= 1).all()
    actual = {
        frozenset(edge) for edge in pigeonhole.find_hamming_edges(nodes, 3).collect()
    }
    expected = {
        frozenset(pair) for pair in fingerprints[np.argwhere(adjacency)].tolist()
    }
    assert len(actual) == len(expected) and actual == expected


def test_radii_minimize_cost_subject_to_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 50, 5)).cumsum(axis=2)
    radii = pigeonhole.allocate_radii(costs)
    assert (radii.sum(axis=0) == 3 - 3 + 1).all() and radii.min() == -1
    for row in range(50):
        candidate_costs = [
            costs[range(3), row, allocation].sum()
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        ]
        assert costs[range(3), row, radii[:, row] + 1].sum() == pytest.approx(
            min(candidate_costs)
        )


def test_correlated_bits_are_grouped_and_part_count_decreases_with_corpus_size():
    bits = np.tile(np.random.default_rng(0).integers(0, 2, (500, 4)), 16).astype(float)
    parts = pigeonhole.group_correlated_bits(bits.T @ bits / 500, 4)
    assert sorted(len(set(part % 4)) for part in parts) == [1, 1, 1, 1]
    assert [
        pigeonhole.choose_part_count(n, 3) for n in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]


def test_graph_contraction_handles_long_chains_and_large_stars(spark, monkeypatch):
    monkeypatch.setattr(contraction, "MAX_LINKS_PER_TASK", 150)
    chain = random.Random(3).sample(range(200), 200)
    pairs = [
        *zip(chain, chain[1:]),
        *[(300, leaf) for leaf in range(200, 400) if leaf != 300],
        (401, 400),
    ]
    edges = create_local_df(
        spark,
        [{"one": src, "other": dst} for src, dst in pairs],
        "one long, other long",
    )
    nodes = spark.range(500).selectExpr("id AS node", "id + 7 AS value")
    expected = {node: node // 200 * 200 + 7 for node in range(402)}
    assert sort_rows(
        contraction.min_value_by_component(nodes, edges).collect()
    ) == sort_rows(expected.items())
