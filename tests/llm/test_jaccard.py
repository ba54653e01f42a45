import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from planfold.llm import set_links
from planfold.llm.graph import label_components
from planfold.llm.jaccard import drop_near_duplicates, jaccard_components
from planfold.llm.jobs import near_duplicate_groups
from planfold.llm.prefixes import PrefixScheme
from planfold.llm.shingle_sets import frequency_rank
from tests.llm.support import (
    DOCUMENTS,
    documents,
    prose,
    naive_connected_components,
    table,
    words,
)
from tests.support.compare import assert_meets_spec, assert_same_rows


def brute_force_dedup(texts, width=5, percent=75):
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - width + 1, 1 if tokens else 0))
        shingle_sets.append({tuple(tokens[i : i + width]) for i in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    roots = naive_connected_components(len(shingle_sets), edges)
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in enumerate(roots)]


def make_near_duplicates(seed, length, num_copies, max_edits):
    """Return a base text and variants, each made by randomly editing an earlier text.

    Replacement words come from a tiny vocabulary so that independent edits can coincide.
    """
    rng = random.Random(seed)
    variants = [words(length, seed)]
    for _ in range(num_copies):
        copy = list(rng.choice(variants))
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(copy) + 1)
            copy[pos : pos + rng.randint(0, 1)] = rng.choices("xy", k=rng.randint(0, 2))
        variants.append(copy)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize(
    ("width", "percent", "classes"), [(5, 75, (8, 4096)), (2, 60, (3, 9))]
)
def test_components_match_brute_force_near_threshold(spark, width, percent, classes):
    passage = prose(60, "passage")
    texts = [
        *make_near_duplicates(1, 80, 150, 5),
        *make_near_duplicates(2, 12, 60, 2),
        *make_near_duplicates(3, 300, 40, 14),
        *(f"{passage} {prose(n, n)}" for n in range(40)),
    ]
    components_df = jaccard_components(
        documents(spark, texts),
        shingle_words=width,
        threshold=percent / 100,
        class_starts=classes,
    )
    assert_same_rows(
        components_df.drop("key"), brute_force_dedup(texts, width, percent)
    )


def test_components_match_brute_force_on_edge_case_texts(spark):
    long_text = prose(60_000, "long")
    texts = [
        None,
        None,
        "",
        " \n\t",
        "One",
        "oNE\n",
        "Éa",
        "éa",
        "a b",
        "a b",
        "b a",
        "a b c d",
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "z " * 9,
        "z " * 5,
        "q" * 5000,
        "q" * 5001,
    ]
    texts += [long_text, f"{long_text} end", "nul\0", "nul"]
    assert_same_rows(
        jaccard_components(documents(spark, texts)).drop("key"),
        brute_force_dedup(texts),
    )


def test_keeps_one_document_per_component_with_duplicate_or_null_ids(spark):
    text, other_text, tied_text = (prose(50, seed) for seed in range(3))
    dropped_rows = [(5, text), (None, text), (3, f"{text} more")]
    retained_rows = [(3, f"{text} more"), (3, other_text), (None, "x"), (8, None)]
    docs_df = table(
        spark,
        DOCUMENTS,
        [*dropped_rows, *retained_rows, (9, tied_text), (9, f"{tied_text} more")],
    )
    deduped_df = drop_near_duplicates(docs_df)
    rows = [row[:2] for row in deduped_df.collect()]
    assert deduped_df.columns == docs_df.columns and len(rows) == len(retained_rows) + 1
    assert_same_rows([row for row in rows if row[0] != 9], retained_rows)


def test_blocking_finds_all_edges_without_pivots(spark, monkeypatch):
    monkeypatch.setattr(set_links, "PIVOTS_PER_SET", 0)
    monkeypatch.setattr(set_links, "TOKENS_PER_BLOCK", 10 * set_links.SET_WEIGHT)
    texts = [
        *make_near_duplicates(4, 60, 200, 4),
        *make_near_duplicates(5, 5000, 6, 150),
    ]
    assert_same_rows(
        jaccard_components(documents(spark, texts)).drop("key"),
        brute_force_dedup(texts),
    )


def test_avoids_all_pairs_comparison_for_large_component_and_shared_template(
    spark, monkeypatch
):
    original_blocks = set_links._blocks
    outsider_counts = []

    def spy_blocks(postings_df):
        outsider_counts.append(postings_df.where("is_outsider").count())
        return original_blocks(postings_df)

    monkeypatch.setattr(set_links, "_blocks", spy_blocks)
    template = prose(94, "template")
    # Two texts are near-duplicates if their non-template words total at most 30.
    texts = [f"{template} {prose(10 + n % 20, n)}" for n in range(1000)]
    components_df = jaccard_components(documents(spark, texts))
    assert components_df.where(
        "component_id = 0"
    ).count() == 550 and outsider_counts == [0]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 120), st.integers(0, 40), st.integers(0, 40), st.integers(0, 2**32)
)
def test_similar_sets_share_signature_within_overlap_bounds(
    overlap, left_only, right_only, seed
):
    rng = np.random.default_rng(seed)
    union_size = overlap + left_only + right_only
    tokens = rng.integers(0, 2**48, union_size, np.uint64)
    tokens |= frequency_rank(rng.choice([2, 5, 6, 50, 70], union_size))
    scheme = PrefixScheme(Fraction(overlap, union_size), (4, 20))
    a, b = (
        dict(zip(*scheme.signatures(np.sort(token_set), len(token_set))))
        for token_set in (tokens[: left_only + overlap], tokens[left_only:])
    )
    assert any(min(a[key], b[key]) >= overlap for key in a.keys() & b.keys())


def test_labels_components_when_edges_exceed_per_task_limit(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    labels = dict(
        label_components(
            table(spark, "a long, b long", edges), links_per_task=20
        ).collect()
    )
    assert [labels.get(node, node) for node in range(90)] == naive_connected_components(
        90, edges
    )


def test_job_matches_sql_spec(spark, sample):
    assert_meets_spec(
        near_duplicate_groups(spark, sample), "near_duplicate_groups", sample
    )
