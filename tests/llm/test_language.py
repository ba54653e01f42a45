from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from planfold.llm.gru import ByteGru
from planfold.llm.jobs import is_held_out, language_predictions
from planfold.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.llm.support import (
    DOCUMENTS,
    documents,
    collect_ordered_by_id,
    read_sample_rows,
    table,
)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two synthetic languages that differ only in letter order."""
    rows = [(n, "abc" * n, "up") for n in range(5, 40)] + [
        (n, "cba" * n, "down") for n in range(5, 40)
    ]
    return fit_language_model(
        table(spark, DOCUMENTS, [*rows, (1, None, "xx"), (2, "abc", None)])
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(3.0 * weight.astype(float) for weight in ByteGru.random(3, 4, rng).weights)
    )
    segments = rng.integers(0, 256, (7, 5), np.uint8)
    labels = rng.integers(0, 4, 5)
    mask = (rng.random((7, 5)) < 0.8).astype(float)

    def compute_loss():
        true_class_probs = network.probabilities(segments)[:, labels, range(5)]
        return -(np.log(true_class_probs) * mask).sum() / mask.sum()

    for weight, gradient in zip(
        network.weights, network.gradients(segments, labels, mask)
    ):
        delta = 1e-7 * rng.normal(size=weight.shape)
        baseline_loss = compute_loss()
        weight += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_handles_edge_cases_and_scores_long_text_in_full(spark, model):
    texts = [None, "", "12 + 3 = 😀", "abc" * 9, "abc" * 3000 + "cba" * 100_000]
    predictions = collect_ordered_by_id(
        identify_language(documents(spark, texts), model), "language"
    )
    assert model.languages == ("down", "up")
    assert [pred.lang for pred in predictions] == ["und", "und", "und", "up", "down"]
    assert [pred.score for pred in predictions] == pytest.approx(
        [0, 0, 0, 1, 0.97], abs=0.03
    )


def test_prediction_is_independent_of_batch(model):
    (single,), (_, batched, _) = map(
        model.identify, (pa.array(["bca"]), pa.array(["c", "bca", "ab"]))
    )
    assert single[0] == batched[0] and single[1] == pytest.approx(batched[1])


def test_filter_drops_undetermined_and_mixed_language_texts(spark, model):
    docs_df = documents(spark, ["abc" * 64, "abc" * 64 + "cba" * 64, "123", None])
    assert filter_by_language_score(
        docs_df, model, min_score=0.7
    ).collect() == docs_df.take(1)


def test_unlabelled_corpus_is_undetermined_but_filter_keeps_alphabetic_text(spark):
    docs_df = documents(spark, ["some text", "123"])
    assert language_predictions(spark, {"documents": docs_df}).first()[2:] == (
        "und",
        0.0,
    )
    assert filter_by_language_score(
        docs_df, fit_language_model(docs_df)
    ).collect() == docs_df.take(1)


def test_held_out_accuracy_without_label_leakage(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "leak").otherwise(F.col("lang"))
    )
    rows = language_predictions(spark, {"documents": masked_df}).collect()
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample, "documents")
    }
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert all(0 <= row.score <= 1 and row.lang_pred != "leak" for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
