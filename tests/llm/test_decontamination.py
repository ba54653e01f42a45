import pickle

import numpy as np
import pytest

from planfold.llm.decontamination import (
    BYTES_PER_WORD,
    drop_contaminated,
    find_benchmark_leaks,
)
from planfold.llm.jobs import benchmark_leak_report
from planfold.llm.simhash import HammingIndex, WindowHasher
from tests.llm.support import (
    documents,
    collect_ordered_by_id,
    prose,
    read_sample_rows,
    table,
    words,
)

BENCHMARK = "item_id long, text string"


def collect_leaks(spark, texts, items, **options):
    benchmark = table(spark, BENCHMARK, enumerate(items))
    leaks_df = find_benchmark_leaks(documents(spark, texts), benchmark, **options)
    return [
        [tuple(leak) for leak in doc_leaks]
        for doc_leaks in collect_ordered_by_id(leaks_df, "leaks")
    ]


def test_fingerprint_is_bitwise_majority_of_window():
    features = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    for start, width in ((0, 1), (17, 11), (2745, 255)):
        bit_counts = [
            sum(int(feature) >> bit & 1 for feature in features[start:][:width])
            for bit in range(64)
        ]
        expected = sum(
            (2 * count > width) << bit for bit, count in enumerate(bit_counts)
        )
        assert WindowHasher(features).fingerprints(
            np.array([start]), width
        ).tolist() == [expected]


@pytest.mark.parametrize("expanded", [True, False])
@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius, expanded):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < radius / 64).view(np.uint64)
    queries = np.tile(fingerprints, 10) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    batches = HammingIndex.of(fingerprints, radius, expanded=expanded).neighbours(
        queries
    )
    assert {pair for batch in batches for pair in zip(*batch)} == {*zip(*expected)}


def test_hot_key_returns_all_matches_in_bounded_batches():
    duplicates = np.full(1000, 7, np.uint64)
    batches = list(
        HammingIndex.of(duplicates, 3, expanded=False).neighbours(duplicates)
    )
    assert max(len(query_ids) for query_ids, _ in batches) < 100_000
    assert (
        np.bincount(
            np.hstack(
                [query_ids * 1000 + match_ids for query_ids, match_ids in batches]
            )
        ).min()
        == 4
    )


def test_large_benchmark_uses_one_broadcast_of_bounded_size(spark, monkeypatch):
    sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    items = [prose(40, seed) for seed in range(2500)]
    leaks = collect_leaks(
        spark, [items[0], prose(40, "clean"), f"So {items[-1]}"], items
    )
    assert [[leak[0] for leak in doc_leaks] for doc_leaks in leaks] == [[0], [], [2499]]
    assert len(sizes) == 1 and sizes[0] <= 40 * 2500 * BYTES_PER_WORD


@pytest.mark.parametrize(
    "options", [{}, {"index_bytes": 500_000}, {"radius": 0, "index_bytes": 50_000}]
)
def test_detects_verbatim_items_at_any_length_and_offset(spark, options):
    items = [prose(length, length) for length in (*range(5, 70), 130, 400, 900)]
    cases = [
        (i, f"é😀 {prose(offset, 'x')}")
        for i in range(len(items))
        for offset in range(12)
    ]
    texts = [f"{prefix}\n{items[i]}. The end" for i, prefix in cases]
    expected = [
        [(i, len(prefix) + 1, len(prefix) + 1 + len(items[i]), 1.0)]
        for i, prefix in cases
    ]
    assert collect_leaks(spark, texts, items, **options) == expected


def test_detects_edited_items_with_exact_scores(spark):
    items = [words(44, seed) for seed in range(200)]
    texts = [
        " ".join([*words(9, "x"), *item[:20], "other", *item[21:], "end"])
        for item in items
    ]
    leaks = collect_leaks(spark, texts, map(" ".join, items))
    assert sum(map(len, leaks)) >= 0.95 * len(items)
    assert {leak[3] for doc_leaks in leaks for leak in doc_leaks} == {35 / 40}


def test_matching_ignores_case_and_punctuation_and_rejects_fragments(spark):
    item = words(40, "item")
    template = prose(60, "template")
    items = [
        " ".join(item),
        None,
        "",
        "too short",
        *(f"{template} {prose(8, seed)}" for seed in range(9)),
    ]
    texts = [
        "“" + "”, ".join(item).upper(),
        f"{prose(30_000, 'long')} {' '.join(item * 3)}",
        *(
            None,
            "",
            "too short",
            " ".join(item[:20]),
            " ".join(sorted(item)),
            f"{template} {prose(8, 'y')}",
        ),
    ]
    assert [
        [leak[0] for leak in doc_leaks]
        for doc_leaks in collect_leaks(spark, texts, items)
    ] == [[0]] * 2 + [[]] * 6


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, ["some text", None])
    assert (
        drop_contaminated(docs, table(spark, BENCHMARK, [])).collect() == docs.collect()
    )


def test_job_flags_documents_containing_benchmark_items(spark, sample):
    items = [row["text"] for row in read_sample_rows(sample, "benchmark")]
    docs = read_sample_rows(sample, "documents")
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leak_report(spark, sample).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= 0.1 * len(verbatim_ids)
    )
