import numpy as np
import pytest

from ebbwatch.llm import embedding_dedup, queries
from ebbwatch.llm.embedding_dedup import find_similar_embeddings
from ebbwatch.llm.rotated_codes import RotatedCodes, choose_bands
from ebbwatch.llm.tables import read_corpus
from ebbwatch.operators import joins
from ebbwatch.runtime import create_local_df
from tests.llm.corpora import (
    brute_force_components,
    id_order,
    sort_rows,
    with_clashing_columns,
)


def vector_at_cosine(rng, unit_vector, cosine):
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def random_unit_vector(rng, dimension):
    vector = rng.standard_normal(dimension)
    return vector / np.linalg.norm(vector)


def table(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_clashing_columns(
        create_local_df(
            spark, records, "vec_id long, embedding array<double>"
        ).repartition(3)
    )


def expected(rows):
    def normalize(vector):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            scaled = np.array(vector) / np.abs(vector).max()
            return scaled / np.linalg.norm(scaled)
        return np.empty(0)

    unit_vectors = [normalize(vector) for _, vector in rows]
    adjacency = np.array(
        [
            [len(a) == len(b) and a @ b >= 0.95 for b in unit_vectors]
            for a in unit_vectors
        ]
    )
    np.fill_diagonal(adjacency, False)
    for (vec_id, _), is_neighbour, component in zip(
        rows, adjacency, brute_force_components(len(rows), adjacency.item)
    ):
        canonical_id = min((rows[i][0] for i in component), key=id_order)
        yield vec_id, int(is_neighbour.sum()), canonical_id, vec_id == canonical_id


def make_edge_case_vectors():
    rng = np.random.default_rng(0)
    centre = random_unit_vector(rng, 64)
    chain = [random_unit_vector(rng, 64)]
    for _ in range(30):
        chain.append(vector_at_cosine(rng, chain[-1], 0.96))
    vectors = [
        *chain,
        *[
            vector_at_cosine(rng, centre, 0.975) * rng.uniform(0.1, 9)
            for _ in range(150)
        ],
        *[centre] * 40,
    ]
    for dimension, cosine in [
        (64, 0.9500001),
        (64, 0.9499999),
        (3, 0.96),
        (300, 0.96),
    ] * 15:
        vectors += [
            base := random_unit_vector(rng, dimension),
            vector_at_cosine(rng, base, cosine),
        ]
    vectors = [
        vector.tolist()
        for vector in [*vectors, centre * 1e300, centre * 1e-300, -centre]
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [None, *centre[1:]],
        [np.nan, *centre[1:]],
        [np.inf, *centre[1:]],
    ]
    rows = list(enumerate([*vectors, *invalid_vectors * 2, [2.0], [5.0], [-1.0]]))
    return [
        *rows,
        rows[5],
        (None, vectors[0]),
        (None, random_unit_vector(rng, 64).tolist()),
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_similar_embeddings_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(embedding_dedup, "STRIP_ROWS", 32)
        monkeypatch.setattr(embedding_dedup, "BANDS_PER_PASS", 5)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rows = make_edge_case_vectors()
    assert sort_rows(
        find_similar_embeddings(table(spark, rows)).collect()
    ) == sort_rows(expected(rows))


@pytest.mark.parametrize("dimension, cosine", [(64, 0.95), (16, 0.5), (136, 0.95)])
def test_cosine_estimates_are_unbiased_with_predicted_stddev(dimension, cosine):
    rng = np.random.default_rng(1)
    left_idx = np.array([0])
    right_idx = np.array([1])
    pair = np.stack(
        [
            base := random_unit_vector(rng, dimension),
            vector_at_cosine(rng, base, cosine),
        ]
    )
    codes_by_seed = [RotatedCodes.of(pair, seed) for seed in range(150)]
    z_scores = [
        (codes.estimates(left_idx, right_idx)[0] - cosine)
        / codes.deviations(left_idx, right_idx, cosine)
        for codes in codes_by_seed
    ]
    assert abs(np.mean(z_scores)) < 0.3 and 0.8 < np.std(z_scores) < 1.2


def test_codes_prune_dissimilar_pairs_and_band_width_grows_with_row_count():
    rng = np.random.default_rng(2)
    codes = RotatedCodes.of(
        np.stack([random_unit_vector(rng, 64) for _ in range(400)]), seed=0
    )
    assert len(codes.undecided(np.arange(200), np.arange(200, 400), 0.95, 5.0)[0]) == 0
    widths = [
        np.bitwise_count(choose_bands(n, 512, 0.95, 1e-5, 0)[0].view(np.uint64)).sum()
        for n in (0, 2**20, 2**30)
    ]
    assert widths == [4, 11, 21]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_embeddings(table(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    rows = (
        read_corpus(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert sort_rows(
        queries.embedding_near_dedup(spark, data_dir).collect()
    ) == sort_rows(expected(rows))
