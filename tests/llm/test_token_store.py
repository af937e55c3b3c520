"""Token files: an exact round trip with the tokenizers library."""

import zlib

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from loanlens.llm import token_store
from loanlens.session import scratch_path

TEXTS = ["the cat and the hat", None, "", " ", "a  b \n c\t d", "it's 12 3a  ", "é🙂 日本 x", "the " * 500, "the cat and the hat"]


@pytest.fixture
def tokenizer():
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("t", "h"), ("th", "e"), ("Ġ", "the"), ("a", "t"), ("Ġ", "a")]
    vocabulary = {t: i + 3 for i, t in enumerate([*letters, *("".join(m) for m in merges)])}
    made = Tokenizer(models.BPE(vocabulary, merges))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return made


def test_files_hold_the_ids_of_every_document(spark, docs, tokenizer):
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(docs(TEXTS), path, tokenizer.to_str(), end_id=2, segment_tokens=40)
    rows, start = token_store.read_documents(spark, path).orderBy("doc_id").collect(), 0
    assert len(rows) == len(TEXTS)
    for r, text in zip(rows, TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_added_tokens_keep_their_own_ids(tokenizer):
    tokenizer.add_special_tokens(["<|end|>"])
    tokenizer.add_tokens([AddedToken("the hat", lstrip=True)])
    encode = token_store.Encoder(tokenizer.to_str()).encode
    for text in ["a <|end|> b", "<|end|>", "a<|end|>the", "the cat and the hat", "<|end| >"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.token_to_id("<|end|>") in np.frombuffer(encode("a <|end|> b"), "<u4")


def test_each_distinct_piece_is_encoded_once(tokenizer, monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED", 4)
    encoder, text = token_store.Encoder(tokenizer.to_str()), "the cat at the hat, a cat\tat it's é\x01 the "
    asked, tokenize = [], encoder.tokenize
    encoder.tokenize = lambda letters: asked.append(letters) or tokenize(letters)
    assert encoder.encode("a cat cat cat") == np.array(tokenizer.encode("a cat cat cat").ids, "<u4").tobytes()
    assert asked == ["a", "Ġcat"]
    for _ in range(2):  # more pieces than it remembers
        assert encoder.encode(text) == np.array(tokenizer.encode(text).ids, "<u4").tobytes()
    assert len(encoder.pieces) <= 4 and len(encoder.words) <= 4


def test_a_segment_tells_where_a_token_occurs(spark, docs, tokenizer):
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(docs(["the a", "a the the"]), path, tokenizer.to_str(), end_id=2)
    found = []
    for r in spark.read.parquet(path).collect():
        found += token_store.Segment(r["doc_ids"], r["lengths"], r["planes"]).occurrences(2)
    assert sorted(found) == [(0, 2), (1, 3)]


def test_an_empty_table_gives_empty_files(spark, docs, tokenizer):
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(docs([]), path, tokenizer.to_str(), end_id=2)
    assert token_store.read_documents(spark, path).count() == 0
