"""Token counts: equal to the SentencePiece library's for every kind of text."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import piece_counts


@pytest.fixture(scope="module")
def model():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


PARTS = ["the", "ing", " ", "  ", "\n", "\t", "▁", "é", "日本", "😀", "ﷺ", "<s>", "<unk>", "<0x0A>", "\x00", "12", "=", "a"]


def test_counts_equal_the_library(model):
    library, ours = sentencepiece.SentencePieceProcessor(model_proto=model), piece_counts.PieceCounter(model)

    @settings(max_examples=500, deadline=None)
    @given(st.text() | st.lists(st.sampled_from(PARTS), max_size=150).map("".join))
    def same(text):
        assert ours.count(text) == len(library.encode(text))

    same()


@pytest.mark.parametrize("text", ["a" * 50_000, " " * 50_001, "日本語" * 20_000, "word " * 50_000])
def test_long_texts(model, text):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert piece_counts.PieceCounter(model).count(text) == len(library.encode(text))


def test_counts_of_a_table(spark, docs, model):
    texts = [None, "", " ", "the cat", "the cat", "é\n"]
    given = docs(texts).selectExpr("*", "'mine' AS N_Tokens", "1 AS known")
    rows = piece_counts.with_token_counts(given, model).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [(r["n_bytes"], r["n_tokens"], r["known"]) for r in rows] == [
        (len((t or "").encode()), len(library.encode(t or "")), 1) for t in texts]
    assert piece_counts.with_token_counts(docs([]), model).count() == 0
