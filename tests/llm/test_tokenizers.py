import os
import random
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from planfold.llm import bpe
from planfold.llm.jobs import (
    BYTE_PAIR_TOKENIZER,
    PIECE_TOKENIZER,
    token_id_digests,
    unigram_token_counts,
)
from planfold.llm.token_counts import ScoredTrie, UnigramModel
from tests.llm.support import documents, collect_ordered_by_id, read_sample_rows, table

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.!-0sléй中😀\0▁",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a" * 100_000,
    " " * 5001,
    "-" * 777,
    "中文" * 3000,
    "\U00011de0a࢏",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_TOKENIZER)
    )


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def texts(sample):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(row["text"] for row in read_sample_rows(sample, "documents")),
    ]


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(codec, library, batch):
    assert codec.encode(pa.array(batch)).to_pylist() == reference_token_ids(
        library, batch
    )


def test_encoding_matches_reference_for_all_tokens_and_random_pairs(codec, library):
    tokens = library.decode_batch([[id_] for id_ in range(50_256)])
    rng = random.Random(1)
    batch = [*tokens, *(token + rng.choice(tokens).lstrip() for token in tokens)]
    assert codec.encode(pa.array(batch)).to_pylist() == reference_token_ids(
        library, batch
    )


def test_job_matches_reference_encoding_and_round_trips(spark, library, texts):
    rows = sorted(
        token_id_digests(spark, {"documents": documents(spark, texts)}).collect()
    )
    texts = [text or "" for text in texts]
    for row, text, ids in zip(
        rows, texts, reference_token_ids(library, texts), strict=True
    ):
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert row[1:] == (
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )


def test_decode_handles_invalid_and_unknown_ids(spark, codec, library):
    id_lists = [[15496, 50256, 995], [172, 253, 64], [64, 99_999], []]
    df = table(
        spark,
        "id long, token_ids array<int>",
        enumerate([*id_lists, None, [None, -1, 64]]),
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert collect_ordered_by_id(bpe.decode(df, codec), "decoded") == expected


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec("word_bpe_49k.json")
    with pytest.raises(ValueError, match="several words"):
        UnigramModel({"of▁the": -1.0})


def test_token_counts_match_reference_unigram_model(spark, texts):
    scores = UnigramModel.from_sentencepiece(PIECE_TOKENIZER).scores
    fallback = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    unigram = Unigram(
        [("<unk>", 0.0), *fallback, *scores.items()], 0, byte_fallback=True
    )
    expected = [
        len(unigram.tokenize(f" {text}".replace("▁", " "))) if text else 0
        for text in texts
    ]
    counts_df = unigram_token_counts(spark, {"documents": documents(spark, texts)})
    assert collect_ordered_by_id(counts_df, "n_tokens") == expected


def test_trie_caches_prefix_scores_and_respects_max_nodes():
    trie = ScoredTrie({"a": -1.0, "b": -1.0, "ab": -2.0, "abb": -4.0}, max_nodes=6)
    # 'ab' ties with 'a' + 'b' and the longer piece is preferred; 'abb' scores below 'ab' + 'b'.
    assert [trie.count(word) for word in (b"abb", b"ab", b"aba", "abé".encode())] == [
        2,
        1,
        2,
        3,
    ]
    assert len(trie) == 1 + len({"a", "ab", "abb", "aba", "abé"})
    assert [trie.count(word) for word in (b"bb", b"ba")] == [2, 2] and len(trie) == 3
