from itertools import product

import numpy as np

from planfold.llm.cap_filters import SphericalCapFilters
from planfold.llm.embedding_dedup import embedding_components
from planfold.llm.jobs import embedding_duplicate_groups
from tests.llm.support import read_sample_rows, naive_connected_components, table
from tests.support.compare import assert_same_rows

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors, labels):
    unit_vectors = normalize_rows(np.array(vectors, np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    components = naive_connected_components(
        len(unit_vectors), zip(*np.nonzero(np.triu(adjacency)))
    )
    return [
        (i, int(adjacency[i].sum()), component, i == component)
        for i, component in enumerate(components)
    ]


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    filters = SphericalCapFilters(codes=2, subcodes=3, words=8, filters_per_code=12)
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(50, 16)))
    directions = np.array(
        [
            sum(code_words)
            for code in (0, 1)
            for code_words in product(*filters.code_words(code, 16).mT)
        ]
    )
    for vector, decoded in zip(unit_vectors, filters.decode(unit_vectors), strict=True):
        assert (
            decoded.tolist()
            == np.flatnonzero(directions @ vector >= filters.threshold).tolist()
        )


def test_pairs_at_threshold_share_a_filter_and_orthogonal_pairs_do_not():
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.normal(size=(1500, 64)))
    noise = rng.normal(size=(1500, 64))
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )
    base_filters, near_filters, far_filters = map(
        SphericalCapFilters().decode,
        (unit_vectors, 0.98 * unit_vectors + 0.199 * orthogonal, orthogonal),
    )
    assert (
        np.mean([bool({*a} & {*b}) for a, b in zip(base_filters, near_filters)]) > 0.99
    )
    assert (
        np.mean([bool({*a} & {*b}) for a, b in zip(base_filters, far_filters)]) < 0.01
    )


def test_edge_counts_and_components_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(2)
    centroids = np.repeat(rng.normal(size=(12, 64)), [600, 30, *[3] * 10], axis=0)
    vectors = (
        (centroids + 0.14 * rng.normal(size=centroids.shape))
        .astype(np.float32)
        .tolist()
    )
    vectors += vectors[:20]
    labels = rng.integers(0, 2, len(vectors)).tolist()
    embeddings = table(spark, EMBEDDINGS, zip(range(len(vectors)), vectors, labels))
    actual = embedding_components(embeddings, filters=SphericalCapFilters(codes=64))
    assert_same_rows(actual, brute_force_dedup(vectors, labels))


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0, 0.0], 1)]
    duplicates = [
        (21, [1.0, 0.0], 1),
        (21, [1.0, 0.0], 1),
        (20, [3e38, 1.0], 1),
        (22, [1e-44, 0.0], 1),
    ]
    expected = [(i, 0, i, True) for i in range(15)]
    expected += [(row[0], 3, 20, row[0] == 20) for row in duplicates]
    assert_same_rows(
        embedding_components(table(spark, EMBEDDINGS, rows + duplicates)), expected
    )


def test_job_matches_brute_force_on_sample_data(spark, sample):
    rows = sorted(read_sample_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_dedup(
        [row["embedding"] for row in rows], [row["label"] for row in rows]
    )
    assert_same_rows(embedding_duplicate_groups(spark, sample), expected)
