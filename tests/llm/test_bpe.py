"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
from itertools import batched

import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.conftest import SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    get_physical_plan,
)
from waferlytics.llm import bpe, queries

WHITESPACE_CHARS = " \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" 'stlS1½.é😀\N{EM DASH}",
    "'s",
    "'re",
    "'ll",
    "ve",
    "'d",
    "'m",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(exclude_categories=["Cs"])),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, tiktoken_ids, texts):
    ids = vocabulary.encode_batch(pa.array(texts))
    assert ids.to_pylist() == [tiktoken_ids(text) for text in texts]
    assert vocabulary.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("lead", ["x", "1", "."])
def test_pre_tokenization_matches_tiktoken_for_every_code_point(lead):
    """``lead`` merges with any following byte, so the ids reveal pre-token boundaries after it."""
    tokens = [*SINGLE_BYTES, *(lead.encode() + byte for byte in SINGLE_BYTES)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    pairs = [
        lead + chr(code_point)
        for code_point in (*range(0xD800), *range(0xE000, 0x110000))
    ]
    texts = ["".join(batch) for batch in batched(pairs, 16)]
    ids = (
        bpe.ByteBpe(bpe.serialize_model(tokens))
        .encode_batch(pa.array(texts))
        .to_pylist()
    )
    assert (
        sum(
            actual != reference.encode_ordinary(text)
            for actual, text in zip(ids, texts)
        )
        == 0
    )


def test_model_loads_in_sentencepiece_with_negative_rank_scores(vocabulary):
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
    assert processor.vocab_size() == vocabulary.size + 1 == 50_257
    assert processor.get_score([0, 300, 50_255]) == [0, -300, -50_255]


def test_merges_lowest_rank_first_then_leftmost():
    tokenizer = bpe.ByteBpe(
        bpe.serialize_model([*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"])
    )
    ids = tokenizer.encode_batch(pa.array(["abc", "aaa", "xyz", "xyzz"])).to_pylist()
    assert ids == [[97, 256], [258, 97], [259], list(b"xyzz")]


def test_full_cache_does_not_affect_encoding(vocabulary, tiktoken_ids, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 0)
    for text in ("the cat sat", "the cat ran"):
        assert vocabulary.encode_batch(pa.array([text])).to_pylist() == [
            tiktoken_ids(text)
        ]


def test_rejects_rank_file_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        bpe.ByteBpe.from_rank_file(tmp_path / "ranks")


def test_edge_case_and_duplicate_rows_round_trip(spark, vocabulary, tiktoken_ids):
    rows = [*EDGE_CASE_TEXTS, "<|endoftext|>", (None, "twice"), (None, "twice")]
    docs = make_docs_df(spark, rows).withColumns(
        {"IDS": lit(1), "decoded": lit(2), "a.b": lit(3)}
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert result.columns == ["doc_id", "text", "source", "a.b", "ids", "decoded"]
    assert "Exchange" not in get_physical_plan(result)
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.decoded.decode() == (row.text or "")
        assert len(row.text or "") > 190_000 or row.ids == tiktoken_ids(row.text or "")
    assert (
        bpe.decode(
            bpe.encode(make_docs_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 50_256, 65],)], "ids array<long>"
    )
    assert [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()] == [
        b"",
        b"ab",
    ]


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, tiktoken_ids):
    actual = collect_by_doc_id(queries.token_round_trip(spark, sample_dir))
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    assert len(actual) == len(docs)
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = tiktoken_ids(text)
        digests = [
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        ]
        assert tuple(actual[doc_id]) == (doc_id, len(ids), *digests)
