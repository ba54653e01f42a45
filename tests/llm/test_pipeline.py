import pytest

import corpus_pipeline
from planfold.catalog import get_module_jobs
from planfold.cli import main
from planfold.llm import bpe, jobs
from tests.llm.support import DOCUMENTS, prose, table
from tests.support.compare import assert_same_rows

SCHEMAS = {
    "documents": DOCUMENTS,
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def test_applies_every_stage_and_preserves_schema(spark, monkeypatch):
    story = prose(80, "story")
    benchmark_text = prose(30, "item")
    long_text = prose(20_000, "long")
    # This credential is fake.
    text_with_secret = f'{prose(20, "code")} token = "0123456789abcdef0123"'
    texts = [
        story,
        f"{story} again",
        None,
        "",
        "1 2 3",
        f"{prose(20, 5)} {benchmark_text}",
        text_with_secret,
        long_text,
    ]
    rows = [(doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)]
    source = {
        "documents": table(spark, DOCUMENTS, [*rows, rows[0]]),
        "benchmark": table(
            spark,
            SCHEMAS["benchmark"],
            [(1, benchmark_text), (1, benchmark_text), (None, None)],
        ),
    }
    original_materialize = corpus_pipeline.materialize
    stage_dfs = []

    def spy_materialize(df):
        stage_dfs.append(original_materialize(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", spy_materialize)
    result_df = corpus_pipeline.run(spark, source)

    assert [df.count() for df in stage_dfs] == [6, 4, 3, 3, 3]
    assert all(df.dtypes == source["documents"].dtypes for df in stage_dfs[:-1])
    expected = [
        (0, story),
        (6, f'{prose(20, "code")} token = "[SECRET]"'),
        (7, long_text),
    ]
    assert_same_rows(
        stage_dfs[3].select("doc_id", "n_chars"),
        [(doc_id, len(text)) for doc_id, text in expected],
    )
    decoded_df = bpe.decode(result_df, bpe.BytePairCodec(jobs.BYTE_PAIR_TOKENIZER))
    assert_same_rows(decoded_df.select("doc_id", "decoded"), expected)


@pytest.mark.parametrize("job", [*get_module_jobs(jobs).values(), corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, job):
    assert (
        job(
            spark, {name: table(spark, ddl, []) for name, ddl in SCHEMAS.items()}
        ).collect()
        == []
    )


def test_cli_lists_jobs(capsys):
    main(["list"], get_module_jobs(jobs))
    assert len(capsys.readouterr().out.splitlines()) == 10
