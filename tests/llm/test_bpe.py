"""Byte-pair encoding against the tokenizers library. All texts are made up for these tests."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from alphapanel.llm import bpe

ODD_TEXTS = ["", " ", "  a", "a  ", "\n\n a\tb", "\x1c\x1d a\x1f", "it's we'll 'sT", "½ ² ٣ 中文 字 𝒳 😀😀", "é" * 50, "a" * 3000,
             "<|endoftext|>x <|endoftext|><|endoftext|>", "<|endoftext", "՘֋ \U0003fc3f", "\x85\xa0 x y", "\0\x7f", "१२ हिन्दी"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts_get_the_ids_of_the_library(library, text):
    known = bpe.vocabulary(bpe.default_vocabulary())
    ids = library.encode(text, add_special_tokens=False).ids
    assert known.encode(text) == ids
    assert known.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_any_text_gets_the_ids_of_the_library(library, text):
    known = bpe.vocabulary(bpe.default_vocabulary())
    ids = known.encode(text)
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert known.decode(ids) == text


@given(st.lists(st.integers(0, 4), max_size=30), st.permutations([(a, b) for a in range(5) for b in range(5)]))
def test_merges_go_lowest_rank_first_and_then_leftmost(symbols, order):
    merges = {pair: (rank << 40, 5 + rank) for rank, pair in enumerate(order[:12])}
    plain = list(symbols)
    while ranked := [(merges[p][0], i) for i, p in enumerate(zip(plain, plain[1:])) if p in merges]:
        _, at = min(ranked)
        plain[at:at + 2] = [merges[plain[at], plain[at + 1]][1]]
    assert bpe.merge_symbols(list(symbols), merges) == plain


def test_incomplete_bytes_decode_as_in_the_library(library):
    known = bpe.vocabulary(bpe.default_vocabulary())
    for ids in ([255, 254, 50256, 10], [188, 160], [], [447, 247, 13]):
        assert known.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_tables_keep_their_rows_and_columns(spark, library):
    rows = [(1, t, "own") for t in [*ODD_TEXTS, None, "word " * 40_000]] + [(1, "a", "own"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = bpe.encode_texts(docs, bpe.default_vocabulary())
    assert encoded.columns == ["doc_id", "ids"]
    want = sorted(library.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows)
    assert sorted(r.ids for r in encoded.collect()) == want
    texts = [r.text for r in bpe.decode_ids(encoded, bpe.default_vocabulary()).collect()]
    assert sorted(texts) == sorted(t or "" for _, t, _ in rows)
    assert bpe.encode_texts(docs.limit(0), bpe.default_vocabulary()).count() == 0


def test_digests_of_documents(spark, tmp_path, library):
    spark.createDataFrame([(1, "a word or two"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in bpe.encode_documents(spark, str(tmp_path)).collect()}
    ids = library.encode("a word or two", add_special_tokens=False).ids
    assert got[1].n_tokens == len(ids) and got[2].n_tokens == 0
    assert got[1].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert got[1].decoded_sha256 == hashlib.sha256(b"a word or two").hexdigest()
    assert got[2].ids_sha256 == got[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
